"""Document and page jobs: character profiles and HTML element extraction.

Both are per-document computations with no cross-row state, so they run on
Arrow batches next to the scan: no shuffle, and Python only sees one batch of
documents at a time.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.functions import html as html_scan
from touchline.functions.html_tags import check_tag

ELEMENT_CHARS = 1 << 22  # of element text in one batch of results

# The per-document helpers travel with the tasks, so Python workers need not
# have this package installed.
for _module in (html_scan, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


@F.pandas_udf(T.StringType())
def _profile_udf(texts: pd.Series) -> pd.Series:
    return texts.map(html_scan.char_profile, na_action="ignore")


def char_profile(documents: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document: each distinct character (code-point order) and its count."""
    return documents.select(id_col, _profile_udf(F.col(text_col)).alias("profile"))


def _element_batches(batches: Iterator[pa.RecordBatch], tag: str, most: int) -> Iterator[pa.RecordBatch]:
    """One row per element, in batches of about ``most`` characters.

    Nested elements repeat their text, so a page's elements can be far longer than the page."""
    def batch_of(rows: list[tuple], ids: pa.Array) -> pa.RecordBatch:
        at, pos, found = zip(*rows)
        return pa.RecordBatch.from_arrays([ids.take(pa.array(at, pa.int64())), pa.array(pos, pa.int32()), pa.array(found, pa.string())],
                                          ["page_id", "pos", "outer_html"])
    for batch in batches:
        ids, rows, size = batch.column(0), [], 0
        for at, page in enumerate(batch.column(1)):
            html = page.as_py()
            for pos, (start, end) in enumerate(html_scan.element_spans(html, tag)):
                rows.append((at, pos, html[start:end]))
                size += end - start
                if size >= most:
                    yield batch_of(rows, ids)
                    rows, size = [], 0
        if rows:
            yield batch_of(rows, ids)


def html_elements(pages: DataFrame, tag: str) -> DataFrame:
    """Every element with ``tag`` per page, in document order: (page_id, pos, outer_html)."""
    name, most = check_tag(tag), ELEMENT_CHARS
    columns = T.StructType([pages.schema["page_id"], T.StructField("pos", T.IntegerType()),
                            T.StructField("outer_html", T.StringType())])
    return pages.select("page_id", "html").mapInArrow(lambda batches: _element_batches(batches, name, most), columns)


def first_html_element(pages: DataFrame, tag: str) -> DataFrame:
    """The first ``tag`` element of each page, NULL when there is none."""
    name = check_tag(tag)

    @F.pandas_udf(T.StringType())
    def first(htmls: pd.Series) -> pd.Series:
        return htmls.map(lambda h: next(iter(html_scan.find_elements(h, name, first=True)), None))
    return pages.select("page_id", first(F.col("html")).alias("outer_html"))
