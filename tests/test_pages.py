import re
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from models import table

ENT = [(r"(?i)&lt;", "<"), (r"(?i)&gt;", ">"), (r"(?i)&quot;", '"'), (r"&#39;", "'"), (r"(?i)&amp;", "&")]


def _decode(s):
    for pat, rep in ENT:
        s = re.sub(pat, rep, s)
    return s


def _elem_text(h, tag):
    m = re.search(rf"<{tag}\b[^>]*>(.*?)</{tag}\s*>", h, re.I | re.S)
    if not m:
        return None
    t = _decode(re.sub(r"<[^>]*>", "", m.group(1))).strip()
    return t or None


def _num(text, label):
    m = re.search(rf"{label}[:\s]*\$?([0-9,]+(?:\.[0-9]+)?)", text, re.I)
    return float(m.group(1).replace(",", "")) if m and m.group(1).replace(",", "") else None


def _ld_price(h):
    import json

    for block in re.findall(r"""<script[^>]*type\s*=\s*["']application/ld\+json["'][^>]*>(.*?)</script\s*>""", h, re.I | re.S):
        try:
            doc = json.loads(block)
        except ValueError:
            continue
        offers = doc.get("offers") if isinstance(doc, dict) else None
        if isinstance(offers, list):
            offers = offers[0] if offers else None
        price = offers.get("price") if isinstance(offers, dict) else None
        try:
            return float(price) if price is not None else None
        except (TypeError, ValueError):
            return None
    return None


class _Anchors(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.out, self.cur = [], None

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.cur = [dict(attrs).get("href"), ""]

    def handle_data(self, data):
        if self.cur is not None:
            self.cur[1] += data

    def handle_endtag(self, tag):
        if tag == "a" and self.cur is not None:
            self.out.append(tuple(self.cur))
            self.cur = None


def test_page_ingest_merges_specs(spark, sf01):
    from ferrule.plans import ingest
    from ferrule.storage import read_latest

    out = ingest.q_page_ingest(spark, sf01)
    rows = out.collect()
    products = spark.read.parquet(f"{sf01}/product_pages.parquet").where("url like '%/products/%'").collect()
    assert sorted(r.page_id for r in rows) == sorted(p.page_id for p in products)
    assert {r.page_id for r in rows if r.outcome == "fetch_failed"} == {p.page_id for p in products if p.http_status != 200}
    merged = [r for r in rows if r.outcome == "merged"]
    assert merged and all(r.pairs > 0 for r in merged)
    catalog = read_latest(spark, "catalog")
    urls = {r.url for r in merged}
    have = {r.source_url for r in catalog.where(catalog.source_url.isin(list(urls))).select("source_url").collect()}
    assert have == urls
    assert catalog.count() == catalog.select("source_url").distinct().count()
