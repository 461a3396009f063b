import json

import pytest
from ferrule.plans import locations
from ferrule.sources.tables import load

# Made-up pages, one per way to hold pairs.
TABLE = "<html><body><h1>Specification of nothing</h1><DIV class='a'><p>x</p><div><h2>Technical Specs</h2><table><tr><th>Item</th><th>Value</th></tr><tr><td>Size</td><td><b>1</b>/2</td></tr><tr><td>Size</td><td>3/4</td></tr><tr><td>Finish</td><td></td></tr></table></div></DIV></body></html>"
LIST = "<section><h3>Specifications</h3><dl><dt>Body Material</dt><i>!</i><dd>Brass &amp; steel</dd><dt>Colour</dt></dl><dl><dt>Other</dt><dd>list</dd></dl></section>"
NEIGHBOURS = f"<article><h4>Specifications</h4><div>Max Pressure</div><span>600 psi</span><div>Connection</div><p>{'x' * 200}</p><div>Colour</div><p>red</p></article>"
UNTITLED = "<div><table><tr><td>none</td></tr></table><table><tr><td>Size</td><td>2</td></tr><tr><td>Pressure</td><td>9</td></tr><tr><td>Temperature</td><td>8"


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (TABLE, {("size", "3/4", "table_extraction", "/html[1]/body[1]/div[1]/div[1]/table[1]/tr[3]/td[2]")}),
        (LIST, {("bodyMaterial", "Brass & steel", "dl_extraction", "/section[1]/dl[1]/dd[1]")}),
        (NEIGHBOURS, {("maxpressure", "600 psi", "div_extraction", "/article[1]/span[1]")}),
        (UNTITLED, {(k, v, "table_extraction", f"/div[1]/table[2]/tr[{i}]/td[2]") for i, (k, v) in enumerate([("size", "2"), ("pressure", "9"), ("temperature", "8")], 1)}),
        ("<h1>Specifications</h1><p>Size: 2</p>", set()),
    ],
)
def test_pairs_keep_their_method_and_place(spark, html, expected):
    rows = spark.createDataFrame([(1, 200, html), (2, 404, html), (3, 200, None), (4, 200, "")], "page_id long, http_status int, html string")
    assert {tuple(r)[1:] for r in locations.pair_locations(rows).where("page_id = 1").collect()} == expected
    assert locations.pair_locations(rows).where("page_id > 1").isEmpty()
