"""Stitch price histories together across symbol renames."""

from pyspark.sql import DataFrame

from wickline.operators.joins import look_up
from wickline.operators.numbering import number_rows
from wickline.operators.rows import derive, last_per_key
from wickline.workspace import checkpoint

# A state is a (symbol, date) pair. This expression builds the state that results from a rename.
_STATE_AFTER_RENAME = "struct(new_symbol AS symbol, effective_date AS trade_date)"


def valid_renames(actions: DataFrame) -> DataFrame:
    """Return the latest complete rename notice per symbol and effective date."""
    complete_renames = actions.filter(
        "action_type = 'RENAME' AND effective_date IS NOT NULL AND new_symbol IS NOT NULL"
    )
    keys = ("symbol", "effective_date")
    return last_per_key(complete_renames, keys, "action_id").select(*keys, "new_symbol")


def stitch_histories(bars: DataFrame, renames: DataFrame) -> DataFrame:
    """Add each bar's ``current_symbol`` after all later renames, and the number of renames as ``rename_count``.

    ``stitched_ordinal`` is the bar's position among all bars with the same current symbol. Any number of histories
    may merge into one and skew the data, so it is computed without a per-symbol window, and the lookups are salted.
    """
    renames = checkpoint(renames)
    first_hops = renames.selectExpr(
        "symbol", "effective_date", f"{_STATE_AFTER_RENAME} AS state"
    )
    resolved_renames = look_up(
        first_hops, _resolve_rename_chains(renames), ["state"], spread_by="symbol"
    ).selectExpr(
        "symbol",
        "effective_date",
        "struct(reached.symbol, moves + 1 AS moves) AS ending",
    )
    stitched = derive(
        _with_next_notice(bars, resolved_renames, "ending"),
        current_symbol="coalesce(ending.symbol, symbol)",
        rename_count="coalesce(ending.moves, 0)",
    )
    return number_rows(
        stitched.drop("ending"),
        ["current_symbol"],
        ["trade_date", "row_id"],
        "stitched_ordinal",
    )


def _resolve_rename_chains(renames: DataFrame) -> DataFrame:
    """Resolve each post-rename state to its final state (``reached``) and hop count (``moves``).

    Uses pointer jumping, so a chain of n renames takes log n iterations. Dates strictly increase
    along a chain, so it terminates even if it returns to an earlier symbol.
    """
    states = (
        renames.selectExpr(f"{_STATE_AFTER_RENAME} AS state")
        .select("state.*")
        .distinct()
    )
    edges = renames.selectExpr(
        "symbol", "effective_date", f"{_STATE_AFTER_RENAME} AS following"
    )
    chains = checkpoint(
        _with_next_notice(states, edges, "following").selectExpr(
            "struct(symbol, trade_date) AS state",
            "coalesce(following, struct(symbol, trade_date)) AS reached",
            "IF(following IS NULL, 0, 1) AS moves",
            "following IS NULL AS ended",
        )
    )
    while not (unresolved := chains.filter("NOT ended")).isEmpty():
        successors = chains.selectExpr(
            "state AS reached", "struct(reached, moves, ended) AS onward"
        )
        extended = look_up(
            unresolved, successors, ["reached"], spread_by="state"
        ).selectExpr(
            "state", "onward.reached", "moves + onward.moves AS moves", "onward.ended"
        )
        chains = checkpoint(
            chains.filter("ended").unionByName(extended).hint("rebalance")
        )
    return chains


def _with_next_notice(df: DataFrame, notices: DataFrame, column: str) -> DataFrame:
    """As-of join ``column`` from the symbol's first notice effective strictly after ``trade_date``.

    Both inputs have at most one row per symbol and date, and are merged in a single window pass.
    """
    unioned = df.unionByName(
        notices.withColumnRenamed("effective_date", "trade_date"),
        allowMissingColumns=True,
    )
    backfill_window = "OVER (PARTITION BY symbol ORDER BY trade_date DESC, _is_notice ROWS UNBOUNDED PRECEDING)"
    flagged = derive(unioned, _is_notice=f"{column} IS NOT NULL")
    filled = derive(flagged, **{column: f"last({column}, true) {backfill_window}"})
    return filled.filter("NOT _is_notice").drop("_is_notice")
