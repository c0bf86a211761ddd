"""Extraction from stored pages. The pages below are made up for the tests."""

import datetime as dt

from mercato.plans import web
from mercato.sources.tables import SCHEMAS, from_frames
from tests.frames import marketplace

NOW = dt.datetime(2018, 5, 1)
SHOP = "https://www.lojabrilho.example/"

PRODUCT_FULL = ('<html><body><script>var t="</p><b>";</script><h1 class="name">\n  Batom &amp; Cor \n</h1>'
                '<span class="cmp-price-price">R$ 1.234,56</span><div class="text"><p>Macio</div></body></html>')
PRODUCT_NO_DESC = '<html><body><h1 class="name">Base</h1><span class="cmp-price-price">R$ 56,90</span></body></html>'
PRODUCT_NO_PRICE = '<html><body><h1 class="name">Sem preço</h1></body></html>'
PRODUCT_EMPTY_PRICE = '<html><body><h1 class="name">Vazio</h1><span class="cmp-price-price"></span></body></html>'
BRAND_PAGE = ('<html><body><div class="product-block"><a href="/p/a-1">A</a></div>'
              '<div class="product-block"><a href="/p/a-1">again</a><a href="#top">top</a><a href=" ">x</a></div>'
              '<div class="product-block"><a href="https://www.lojabrilho.example/p/b-2">B</a></div>'
              '<div class="product-block"><a href="/p/never-3">C</a></div></body></html>')
INDEX = ('<html><body><div class="tag" data-item-name="marca-um"><span>Um</span></div>'
         '<ul class="brands-list"><li><a href="/marca_dois/">Dois</a></li></ul></body></html>')
RANKED = ('<html><body><h3 class="page-title">Lista</h3><ol>'
          '<li class="rank-item"><h3>7. Dr. Example</h3><span class="rank-year">1964</span>'
          '<span class="rank-rating">8.5</span></li>'
          '<li class="rank-item"><h3>8. Outro</h3><span class="rank-year">2005</span>'
          '<span class="rank-rating">7.0</span></li></ol></body></html>')
SEARCH = ('<html><body><div class="result"><a href="https://maps.Google.example/x">g</a></div>'
          '<div class="result"><h3>Fora</h3><a href="https://site.example/a"><h3>Dentro</h3></a>'
          '<div class="snippet">curto</div></div>'
          '<div class="result"><a href="http://site.example/b">http</a></div>'
          '<div class="result"><a href="https://site.example/c"></a></div></body></html>')


def pages(spark, rows):
    data = [(i + 1, url, NOW + dt.timedelta(minutes=i), 200 if html else 500, html) for i, (url, html) in enumerate(rows)]
    return from_frames(spark, {"store_pages": spark.createDataFrame(data, SCHEMAS["store_pages"])})


def test_products_fields_and_drops(spark):
    m = pages(spark, [(SHOP + "p/full-1", PRODUCT_FULL), (SHOP + "p/nodesc-2", PRODUCT_NO_DESC),
                      (SHOP + "p/noprice-3", PRODUCT_NO_PRICE), (SHOP + "p/empty-4", PRODUCT_EMPTY_PRICE),
                      (SHOP + "p/failed-5", None)])
    rows = {r["url"].rsplit("/", 1)[1]: r for r in web.extract_products(m).collect()}
    assert set(rows) == {"full-1", "nodesc-2", "empty-4"}
    assert rows["full-1"]["title"] == "Batom & Cor" and float(rows["full-1"]["price_amount"]) == 1234.56
    assert rows["full-1"]["description"] == "Macio"
    assert rows["nodesc-2"]["description"] == "No description available"
    assert rows["empty-4"]["price"] == "" and rows["empty-4"]["price_amount"] is None


def test_links_are_absolute_unique_and_ordered(spark):
    m = pages(spark, [(SHOP + "marca", BRAND_PAGE)])
    got = [(r["position"], r["link_url"]) for r in web.extract_links(m).orderBy("position").collect()]
    assert got == [(1, SHOP + "p/a-1"), (2, SHOP + "p/b-2"), (3, SHOP + "p/never-3")]


def test_brand_catalog_follows_links(spark):
    m = pages(spark, [(SHOP + "marcas?pagina=1", INDEX), (SHOP + "marca-um", BRAND_PAGE),
                      (SHOP + "p/a-1", PRODUCT_FULL), (SHOP + "p/b-2", PRODUCT_NO_PRICE)])
    assert sorted(r["brand"] for r in web.brand_index(m).collect()) == ["marca-um", "marca_dois"]
    cat = web.scrape_brand_catalog(m, limit=5).collect()
    assert [(r["brand"], r["url"]) for r in cat] == [("marca-um", SHOP + "p/a-1")]
    assert [(r["brand"], r["products_count"]) for r in web.brand_summary(m).collect()] == [("marca-um", 1)]


def test_ranked_titles_keep_inner_dots(spark):
    m = pages(spark, [("https://ranking.example/lista/x", RANKED)])
    got = [(r["position"], r["title"], r["year"], r["rating"]) for r in web.ranked_list(m, year_filter=False).collect()]
    assert sorted(got) == [(1, "Dr. Example", 1964, 8.5), (2, "Outro", 2005, 7.0)]
    assert [r["position"] for r in web.ranked_list(m).collect()] == [2]


def test_search_results_rules(spark):
    m = pages(spark, [("https://busca.example/search?q=a", SEARCH)])
    got = {r["URL"]: (r["Title"], r["Description"]) for r in web.search_results(m).collect()}
    assert got == {"https://site.example/a": ("Dentro", "curto"),
                   "https://site.example/c": ("No title found", "No description found")}


def test_csv_round_trip(spark, workdir):
    rows = [("Título, com vírgula", "", 'diz "olá"\nsegunda linha', SHOP + "p/a-1", "marca-um"),
            ("B", "R$ 1,00", "ok", SHOP + "p/b-2", "marca_dois")]
    cat = spark.createDataFrame(rows, "title string, price string, description string, url string, brand string")
    cat = cat.withColumn("price_amount", web.parse_price(cat["price"]))
    out = {r["brand"]: r["folder_name"] for r in web.export_brand_catalog_csv(cat, workdir).collect()}
    assert out == {"marca-um": "marca_um", "marca_dois": "marca_dois"}
    back = sorted(tuple(r) for r in web.read_brand_csv(spark, workdir).collect())
    assert back == sorted(rows)


def test_read_csv_with_bom_crlf_and_header_only(spark, workdir):
    import os

    from mercato.sources.csv import read_csv

    folder = os.path.join(workdir, "csv")
    os.makedirs(folder)
    # A made-up translation file: byte-order mark, CRLF line ends, a quoted line break.
    with open(os.path.join(folder, "a.csv"), "wb") as fh:
        fh.write("﻿product_category_name,product_category_name_english\r\n"
                 "beleza_saude,health_beauty\r\n\"casa\r\nconforto\",\"home \"\"comfort\"\"\"\r\n".encode("utf-8"))
    schema = "product_category_name string, product_category_name_english string"
    rows = sorted(tuple(r) for r in read_csv(spark, folder, schema).collect())
    # The quoted CRLF comes back as one line break.
    assert rows == [("beleza_saude", "health_beauty"), ("casa\nconforto", 'home "comfort"')]
    empty = os.path.join(workdir, "empty")
    os.makedirs(empty)
    with open(os.path.join(empty, "b.csv"), "w") as fh:
        fh.write("Title,Year,Rating\n")
    assert read_csv(spark, empty, "Title string, Year string, Rating string").count() == 0


def test_rule_extraction_in_document_order(spark):
    m = pages(spark, [(SHOP + "p/full-1", PRODUCT_FULL), (SHOP + "marca", BRAND_PAGE)])
    rules = [web.Rule("link", tag="a", has_attr="href", ancestor_cls="product-block", attr="href"),
             web.Rule("title", cls="name", first=True),
             web.Rule("again", tag="a", contains_text="again")]
    rows = sorted((r["page_id"], r["field"], r["position"], r["text"], r["attr_value"])
                  for r in web.extract_page_elements(m, rules).collect())
    assert (1, "title", 1, "Batom & Cor", None) in rows
    links = [r for r in rows if r[1] == "link"]
    assert [r[4] for r in links] == ["/p/a-1", "/p/a-1", "#top", " ", "https://www.lojabrilho.example/p/b-2", "/p/never-3"]
    assert [r[2] for r in links] == [1, 2, 3, 4, 5, 6]
    assert [r[3] for r in rows if r[1] == "again"] == ["again"]


def test_every_fetch_is_read_and_a_bad_link_costs_only_itself(spark):
    from mercato.sources.tables import from_frames

    # Made-up pages: one URL fetched twice, with a malformed link.
    html = '<div class="product-block"><a href="http://[">x</a><a href="/p/a-1">y</a></div>'
    rows = [(n, "https://www.lojabrilho.example/brand", None, 200, html) for n in (1, 2)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp_ntz, http_status int, html string")
    m = from_frames(spark, {"store_pages": pages})
    found = web.extract_page_elements(m, [web.Rule("link", tag="a")]).collect()
    assert {r["page_id"] for r in found} == {1, 2}
    assert [r["link_url"] for r in web.links_within(pages.where("page_id = 1"), "product-block").collect()] == [
        "https://www.lojabrilho.example/p/a-1"]


def test_prices_with_signs_and_decimals(spark):
    got = spark.createDataFrame([("-5,00",), ("56,901",), ("R$ 1.234,56",), ("",), ("sob consulta",)], "p string").select(
        web.parse_price("p").alias("v")).collect()
    assert [None if r["v"] is None else str(r["v"]) for r in got] == ["-5.00", "56.90", "1234.56", None, None]


def test_crawl_queue(spark):
    day = dt.datetime(2018, 1, 1)
    links = """<a href="/b#top">b</a><a href="/b">b</a><a href="http://[">bad</a><a href="#x">x</a>
        <a href="HTTPS://A.example/c">c</a><a href="https://other.example/d">d</a><a href="mailto:x@a.example">m</a><a href="/">home</a>"""
    pages = [
        (1, "https://a.example/", day, 200, links), (2, "https://a.example/b", day, 500, None),
        (3, "https://a.example/b", day + dt.timedelta(1), 404, None), (4, "https://a.example/e", day, 503, None),
        (5, "https://a.example/f", day, 500, None), (6, "https://a.example/f", day, 200, '<a href="/b">b</a>'),
    ]
    got = {tuple(r) for r in web.crawl_queue(marketplace(spark, store_pages=pages)).collect()}
    assert got == {("https://a.example/b", 2, 2, 404), ("https://A.example/c", 1, 0, None),
                   ("https://a.example/e", 0, 1, 503)}


def test_a_malformed_link_costs_only_itself(spark):
    index = INDEX.replace("<li>", '<li><a href="http://[">?</a></li><li>', 1)
    m = pages(spark, [(SHOP + "marcas?pagina=1", index)])
    assert {r["brand"] for r in web.brand_index(m).collect()} == {"marca-um", "marca_dois"}


def test_pages_that_cannot_be_read_are_listed(spark, monkeypatch):
    class Broken(web.Rule):
        def matches(self, node):
            if node.text() == "broken":
                raise RuntimeError("no way to read this")
            return super().matches(node)

    m = pages(spark, [(SHOP + "a", "<h1>broken</h1>"), (SHOP + "b", "<h1>fine</h1>")])
    rules = [Broken("heading", tag="h1")]
    assert [(r["page_id"], r["text"]) for r in web.extract_elements(m.pages, rules).collect()] == [(2, "fine")]
    assert [tuple(r) for r in web.skipped_pages(m.pages, rules).collect()] == [(1, "RuntimeError: no way to read this")]


def test_gaps_of_the_catalogue(spark):
    linking = "".join(f'<div class="product-block"><a href="{h}">x</a></div>' for h in (
        "/p/full-1", "/p/noprice-2", "/p/notitle-3", "/p/failed-4", "/p/never-5", "http://[", "/p/empty-6"))
    m = pages(spark, [(SHOP + "marca", linking), (SHOP + "outra", linking), (SHOP + "p/full-1", PRODUCT_FULL),
                      (SHOP + "p/noprice-2", PRODUCT_NO_PRICE), (SHOP + "p/notitle-3", "<p>nothing</p>"), (SHOP + "p/failed-4", None),
                      (SHOP + "p/empty-6", PRODUCT_EMPTY_PRICE), (SHOP + "p/noprice-2", None), (SHOP + "p/unlinked-7", PRODUCT_NO_PRICE)])
    got = {r["url"].rsplit("/", 1)[1]: tuple(r)[1:] for r in web.catalog_gaps(m).collect()}
    assert got == {"noprice-2": ("no price", 2, 500), "notitle-3": ("no title", 2, 200), "failed-4": ("fetch failed", 2, 500),
                   "never-5": ("not fetched", 2, None)}


def test_only_linked_pages_are_parsed(spark):
    m = pages(spark, [(SHOP + "marcas?pagina=1", INDEX), (SHOP + "marca-um", BRAND_PAGE), (SHOP + "p/a-1", PRODUCT_FULL),
                      (SHOP + "p/unlinked-9", PRODUCT_FULL)])
    assert [r["url"] for r in web.scrape_brand_catalog(m).collect()] == [SHOP + "p/a-1"]
    linked = web.latest_pages(m, urls=spark.createDataFrame([(SHOP + "p/a-1",), (SHOP + "p/never",)], "url string"))
    assert [r["url"] for r in linked.collect()] == [SHOP + "p/a-1"]
