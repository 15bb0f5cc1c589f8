-- The bytes of each text that has tokens. A token can end inside a character, so bytes are joined as hex digits.
SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS decoded
FROM text_tokens LEFT JOIN vocabulary USING (token)
GROUP BY text
HAVING count(digits) = count(*)
