"""Reader for raw feed API responses: each file holds one JSON page with a list of records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    inline,
    lit,
    raise_error,
    size,
    validate_utf8,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from lakeproducts.errors import SourceFormatError
from lakeproducts.schemas import FEED_RECORDS, struct

_RECORD_SCHEMA = StructType(
    [field for field in FEED_RECORDS if field.name != "fetch_date"]
)
_PAGE_SCHEMA = struct(results=ArrayType(_RECORD_SCHEMA))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all pages in a folder, excluding personal data. Fail on invalid pages.

    Spark skips empty files, and its JSON reader ignores anything after a file's first object. To
    catch both, files are counted and each is parsed as an array that must have exactly one element.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup="true")
    if files.filter("length > 0").count() < len(files.inputFiles()):
        raise SourceFormatError(f"{path} has an empty file in place of a page")

    json_array = concat(
        lit("["), validate_utf8(col("content").cast("string")), lit("]")
    )
    pages = from_json(json_array, ArrayType(_PAGE_SCHEMA), {"mode": "FAILFAST"}).alias(
        "pages"
    )
    results = when(size("pages") == 1, col("pages")[0]["results"])
    page_error = raise_error(
        concat("path", lit(" is not one page with a list of results"))
    )
    return files.select("path", pages).select(inline(coalesce(results, page_error)))
