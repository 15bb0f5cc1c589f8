"""Job that downloads the exchange's daily files to a landing folder."""

from collections.abc import Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wickline import __version__
from wickline.functions import dates
from wickline.operators.calendar import DateRange
from wickline.sources.named_files import Folder
from wickline.sources.outputs import replace_table
from wickline.sources.storage import Storage
from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

_REQUEST_HEADERS = {"User-Agent": f"wickline/{__version__}"}
_TIMEOUT_SECONDS = 60
_BYTES_PER_READ = 1 << 20


def download_daily_files(
    spark: SparkSession,
    start: str,
    end: str,
    archive_url: str,
    output: str,
    connections: int = 4,
) -> DataFrame:
    """Download each trading day's file from an archive to ``output/landing`` for ingestion.

    ``start`` and ``end`` are DDMMYYYY; the end date and weekends are excluded. At most ``connections`` requests
    run concurrently. A failed download (e.g. on a holiday) does not stop the run or overwrite an existing
    file. Returns the ``output/attempts`` table, where ``problem`` holds each day's error, or null on success.
    """
    landing_path = Storage(spark).qualify(f"{output}/landing")
    Folder(landing_path).create()
    days = (
        DateRange.parse(start, end)
        .days(spark, "file_date")
        .filter(~dates.is_weekend("file_date"))
    )
    files = days.withColumn(
        "file_name", dates.daily_file_name("file_date")
    ).repartition(connections, "file_date")

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = Folder(landing_path)
        for batch in batches:
            errors = [
                fetch_file(archive_url, name, target)
                for name in batch["file_name"].to_pylist()
            ]
            yield batch.append_column("problem", pa.array(errors, pa.string()))

    attempts = files.mapInArrow(
        fetch_partition, "file_date date, file_name string, problem string"
    )
    return replace_table(attempts, f"{output}/attempts")


def fetch_file(archive_url: str, file_name: str, target: Folder) -> str | None:
    """Download one file to ``target``. Return an error message on failure, or None on success."""
    request = Request(
        f"{archive_url.rstrip('/')}/{file_name}", headers=_REQUEST_HEADERS
    )
    try:
        with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
            target.write(file_name, _stream_body(response))
    except HTTPError as error:
        return f"status {error.code}"
    except (OSError, HTTPException) as error:
        return str(error)
    return None


def _stream_body(response) -> Iterator[bytes]:
    bytes_received = 0
    while chunk := response.read(_BYTES_PER_READ):
        bytes_received += len(chunk)
        yield chunk
    if bytes_received < int(response.headers.get("Content-Length", 0)):
        raise ConnectionError(f"the response broke off after {bytes_received} bytes")
