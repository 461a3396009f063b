"""Label/value pairs with their place in the page, as a basis for extraction rules.

Each page is parsed once, in its row: the section, the method and the pairs are found there and
nothing but the pairs leaves the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.text import strip_ws
from ferrule.operators.page import Page
from ferrule.plans.profile import normalise_label
from ferrule.sources.tables import load

CONTAINERS = ("div", "section", "article", "table")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
HEADING_WORDS = ("specification", "technical spec")
TABLE_WORDS = ("item", "size", "body material", "pressure", "temperature", "connection")
LABEL_WORDS = ("item", "size", "material", "pressure", "temperature", "connection")
#: First cells of heading rows, which name no property.
COLUMN_TITLES = ("item", "value", "specification")
LONGEST_VALUE = 200

Pairs = Iterator[tuple[dict, dict | None]]


def section(page: Page) -> dict | None:
    """The nearest container around the first heading that announces specifications, else the first table that names three properties."""
    for element in page.elements:
        if element["tag"] in HEADINGS and any(word in element["text"].lower() for word in HEADING_WORDS):
            around = [page.elements[i] for i in element["path"] if page.elements[i]["tag"] in CONTAINERS]
            if around:
                return around[-1]
    tables = (e for e in page.elements if e["tag"] == "table" and sum(word in e["text"].lower() for word in TABLE_WORDS) >= 3)
    return next(tables, None)


def table_rows(page: Page, part: dict) -> Pairs:
    table = part if part["tag"] == "table" else next(page.inside(part, "table"), None)
    for row in page.inside(table, "tr") if table else ():
        cells = page.cells(row)
        if len(cells) > 1 and cells[0]["text"].lower() not in COLUMN_TITLES:
            yield cells[0], cells[1]


def definitions(page: Page, part: dict) -> Pairs:
    for terms in page.inside(part, "dl"):
        yield from ((term, page.after(term, "dd")) for term in page.inside(terms, "dt"))
        return


def neighbours(page: Page, part: dict) -> Pairs:
    for label in page.inside(part, "div"):
        if any(word in label["text"].lower() for word in LABEL_WORDS):
            value = page.after(label)
            yield label, value if value and len(value["text"]) < LONGEST_VALUE else None


#: Methods in the order they are tried; the first that yields a pair gives all of them.
METHODS: dict[str, Callable[[Page, dict], Pairs]] = {"table_extraction": table_rows, "dl_extraction": definitions, "div_extraction": neighbours}


def located_pairs(html: str) -> list[dict]:
    page = Page(html)
    part = section(page)
    for method, find in METHODS.items() if part else ():
        found = [
            {"label": label["text"], "value": value["text"], "method": method, "value_path": value["xpath"]}
            for label, value in find(page, part) if value and label["text"] and value["text"]
        ]
        if found:
            return found
    return []


def pair_locations(pages: DataFrame) -> DataFrame:
    """(page_id, spec_key, value, method, value_path) for the fetched pages of ``pages`` (page_id, http_status, html).
    Of a key that a page has twice, the last pair counts. Pages without a section or pairs have no rows."""
    pairs = "pairs array<struct<label: string, value: string, method: string, value_path: string>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.string()) for name in ("label", "value", "method", "value_path")]))
        for batch in batches:
            found = [located_pairs(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(found, kind)], names=["page_id", "pairs"])

    rows = pages.where("http_status = 200 and html <> ''").select("page_id", "html").mapInArrow(run, f"page_id long, {pairs}")
    keyed = rows.withColumn("keys", F.transform("pairs", lambda p: normalise_label(F.lower(strip_ws(p["label"])))))
    rows = keyed.select("page_id", "keys", F.posexplode("pairs").alias("at", "pair")).withColumn("spec_key", F.get("keys", F.col("at")))
    last = ~F.array_contains(F.slice("keys", F.col("at") + 2, F.size("keys")), F.col("spec_key"))
    return rows.where(last).select("page_id", "spec_key", "pair.value", "pair.method", "pair.value_path")


def spec_pair_locations(spark: SparkSession, base: str) -> DataFrame:
    return pair_locations(load(spark, base, "product_pages"))
