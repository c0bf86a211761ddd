"""Records extracted from stored web pages.

Pages are rows ``(page_id, url, fetched_at, http_status, html)``. Parsing is
per page, inside ``mapInPandas`` tasks over Arrow batches; following a link
is a join on URL, so crawling a catalogue is a distributed join rather than
a sequential fetch loop. A page that fails to parse yields no rows, is reported
with its error (:func:`skipped_pages`, :func:`catalog_gaps`), and never
fails the job.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass, field
from urllib.parse import unquote, urljoin, urlparse

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.html import Node, parse
from mercato.session import reliable_checkpoint, ship_package
from mercato.sources.csv import WRITE_OPTIONS, read_csv, write_csv
from mercato.sources.tables import Marketplace

SHOP = "https://www.lojabrilho.example/"
SEARCH_PREFIX = "https://busca.example/search"
RANKING_PREFIX = "https://ranking.example/lista/"
BRAND_INDEX_PREFIX = "https://www.lojabrilho.example/marcas"


def latest_page_fetch(m: Marketplace) -> DataFrame:
    """Per URL, the latest fetch that returned a page, plus fetch and failure counts."""
    ok = F.col("html").isNotNull()
    agg = m.pages.groupBy("url").agg(
        F.max_by(F.when(ok, F.struct("page_id", "fetched_at")), F.when(ok, F.struct("fetched_at", "page_id"))).alias(
            "_latest"),
        F.count(F.lit(1)).alias("fetch_count"),
        F.count_if(~ok).alias("failed_count"),
    )
    return agg.where(F.col("_latest").isNotNull()).select(
        "url", "_latest.page_id", "_latest.fetched_at", "fetch_count", "failed_count"
    )


def latest_pages(m: Marketplace, prefix: str | None = None, urls: DataFrame | None = None) -> DataFrame:
    """``page_id, url, html`` of the latest successful fetch of each URL, or of those in ``urls`` (``url``).

    The choice is made on the short columns, before any page is read.
    """
    pages = m.pages.where(F.col("html").isNotNull())
    if prefix:
        pages = pages.where(F.col("url").startswith(prefix))
    latest = latest_page_fetch(m)
    if urls is not None:
        latest = latest.join(urls, "url", "left_semi")
    return pages.join(latest.select("page_id"), "page_id", "left_semi").select("page_id", "url", "html")


def _absolute(url: str, href: str) -> str | None:
    """The address that a link of page ``url`` leads to; None if it is malformed."""
    try:
        return urljoin(url, href)
    except ValueError:
        return None


def _read(pages: DataFrame, per_page, schema: T.StructType) -> DataFrame:
    """Run ``per_page(page_id, url, root) -> list[tuple]`` over every page.

    A page that can't be read gives one row with the error in ``failure``,
    and its ``page_id``; its other columns are null.
    """
    ship_package(pages.sparkSession)
    names = [f.name for f in schema.fields]

    def run(batches):
        for pdf in batches:
            rows = []
            for pid, url, html in zip(pdf["page_id"], pdf["url"], pdf["html"]):
                try:
                    found = per_page(int(pid), url, parse(html))
                    rows.extend((*r, None) for r in found)
                except Exception as error:  # whatever is wrong with one page must not stop the others
                    rows.append((*(int(pid) if n == "page_id" else None for n in names), f"{type(error).__name__}: {error}"))
            yield pd.DataFrame(rows, columns=[*names, "failure"], dtype="object")

    out = T.StructType([*schema.fields, T.StructField("failure", T.StringType())])
    return pages.select("page_id", "url", "html").mapInPandas(run, schema=out)


def _extract(pages: DataFrame, per_page, schema: T.StructType) -> DataFrame:
    """What ``per_page`` finds on the pages that can be read."""
    return _read(pages, per_page, schema).where("failure is null").drop("failure")


# ----------------------------------------------------------- generic rules


@dataclass
class Rule:
    """What to extract: elements matching all given conditions, in document order.

    ``attr`` returns that attribute instead of the text; ``first`` keeps only
    the first match per page.
    """

    field: str
    tag: str | None = None
    cls: str | None = None
    has_attr: str | None = None
    attr_value: str | None = None
    ancestor_cls: str | None = None
    ancestor_tag: str | None = None
    contains_text: str | None = None
    attr: str | None = None
    first: bool = False
    url_prefix: str | None = None

    def matches(self, node: Node) -> bool:
        if self.tag and node.tag != self.tag:
            return False
        if self.cls and not node.has_class(self.cls):
            return False
        if self.has_attr and self.has_attr not in node.attrs:
            return False
        if self.has_attr and self.attr_value is not None and node.attrs.get(self.has_attr) != self.attr_value:
            return False
        if self.ancestor_cls and not any(a.has_class(self.ancestor_cls) for a in node.ancestors()):
            return False
        if self.ancestor_tag and not any(a.tag == self.ancestor_tag for a in node.ancestors()):
            return False
        if self.contains_text and self.contains_text not in node.text():
            return False
        return True


DEFAULT_RULES = [
    Rule("product_title", cls="name", first=True),
    Rule("product_price", cls="cmp-price-price", first=True),
    Rule("product_description", cls="text", first=True),
    Rule("product_link", tag="a", has_attr="href", ancestor_cls="product-block", attr="href"),
    Rule("brand_tag", tag="div", cls="tag", has_attr="data-item-name", attr="data-item-name"),
    Rule("brand_link", tag="a", has_attr="href", ancestor_cls="brands-list", attr="href"),
    Rule("result_heading", tag="h3", ancestor_cls="result"),
    Rule("rank_title", tag="h3", ancestor_cls="rank-item"),
    Rule("installments", tag="span", contains_text="sem juros"),
]

_ELEMENTS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("field", T.StringType()),
    T.StructField("position", T.IntegerType()), T.StructField("text", T.StringType()),
    T.StructField("attr_value", T.StringType()),
])


def _rule_matches(rules: list[Rule]):
    def per_page(pid, url, root):
        out = []
        for rule in rules:
            if rule.url_prefix and not (url or "").startswith(rule.url_prefix):
                continue
            pos = 0
            for node in root.iter():
                if rule.matches(node):
                    pos += 1
                    value = node.attrs.get(rule.attr) if rule.attr else None
                    out.append((pid, rule.field, pos, node.text(), value))
                    if rule.first:
                        break
        return out

    return per_page


def extract_elements(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, field, position, text, attr_value`` for every rule match, in document order."""
    return _extract(pages, _rule_matches(rules), _ELEMENTS)


def skipped_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """``page_id, failure`` for every page that :func:`extract_elements` has to leave out."""
    return _read(pages, _rule_matches(rules), _ELEMENTS).where("failure is not null").select("page_id", "failure")


def extract_page_elements(m: Marketplace, rules: list[Rule] | None = None) -> DataFrame:
    """Matches of the default (or given) rules on every stored page, earlier fetches of a URL included."""
    return extract_elements(m.pages.where(F.col("html").isNotNull()), rules or DEFAULT_RULES)


# ------------------------------------------------------------------ links

_LINKS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("link_url", T.StringType()),
])


def _links(url: str, root: Node, within: str) -> list[str]:
    """Absolute links inside elements of class ``within``, each once."""
    found: dict[str, None] = {}
    for node in root.find_all("a"):
        if "href" not in node.attrs or not any(a.has_class(within) for a in node.ancestors()):
            continue
        href = node.attrs["href"].strip()
        absolute = None if not href or href.startswith("#") else _absolute(url, href)
        if absolute is not None:
            found.setdefault(absolute)
    return list(found)


def links_within(pages: DataFrame, within: str = "product-block") -> DataFrame:
    """Absolute links inside elements of class ``within``; first occurrence per page kept."""
    return _extract(pages, lambda pid, url, root: [(pid, n, link) for n, link in enumerate(_links(url, root, within), 1)], _LINKS)


def extract_links(m: Marketplace, within: str = "product-block") -> DataFrame:
    """De-duplicated absolute links inside ``within`` regions of every latest page."""
    return links_within(latest_pages(m), within)


_TARGETS = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType())])


def _host(url: str) -> str | None:
    """Lower-case host of an http or https address; None for any other."""
    try:
        parts = urlparse(url)
        return parts.hostname if parts.scheme in ("http", "https") else None
    except ValueError:
        return None


def own_site_links(pages: DataFrame) -> DataFrame:
    """``page_id, url`` for each different address on its own host that a page links to, without fragments."""

    def per_page(pid, url, root):
        found = set()
        for node in root.find_all("a"):
            href = (node.attrs.get("href") or "").strip()
            target = None if not href or href.startswith("#") else _absolute(url, href)
            host = _host(target) if target else None
            if host and host == _host(url):
                found.add(target.split("#", 1)[0])
        return [(pid, target) for target in sorted(found)]

    return _extract(pages, per_page, _TARGETS)


def crawl_queue(m: Marketplace) -> DataFrame:
    """Addresses still to be fetched: linked from stored pages or tried before, but never stored.

    ``last_status`` is the status of the latest failed fetch. Malformed links
    and pages that can't be parsed are skipped on their own.
    """
    linked = own_site_links(latest_pages(m)).groupBy("url").agg(F.count(F.lit(1)).alias("linking_pages"))
    fetched = m.pages.groupBy("url").agg(
        F.count(F.lit(1)).alias("failed_fetches"), F.count("html").alias("_stored"),
        F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status"))
    return fetched.join(linked, "url", "full").where(F.coalesce("_stored", F.lit(0)) == 0).select(
        "url", F.coalesce("linking_pages", F.lit(0)).alias("linking_pages"),
        F.coalesce("failed_fetches", F.lit(0)).alias("failed_fetches"), "last_status")


# ---------------------------------------------------------- search results

_RESULTS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("Title", T.StringType()), T.StructField("URL", T.StringType()),
    T.StructField("Description", T.StringType()),
])


def _first_text(nodes) -> str | None:
    for n in nodes:
        t = n.text()
        if t:
            return t
    return None


def search_results(m: Marketplace, exclude: str = "google") -> DataFrame:
    """Organic results of stored search pages, unique by URL (first page and position kept)."""

    def per_page(pid, url, root):
        out = []
        for pos, block in enumerate(root.find_all("div", "result"), start=1):
            link = None
            for a in block.find_all("a"):
                href = a.attrs.get("href")
                if href and href.startswith("https://") and exclude not in href.lower():
                    link = a
                    break
            if link is None:
                continue
            inner = link.find("h3")
            outer = block.find("h3")
            title = (inner.text() if inner is not None else "") or (outer.text() if outer is not None else "") \
                or link.text() or "No title found"
            desc = None
            for d in block.find_all("div"):
                cls = d.attrs.get("class") or ""
                t = d.text()
                if t and ("desc" in cls or "snippet" in cls or len(t) > 50):
                    desc = t
                    break
            out.append((pid, pos, title, link.attrs["href"], desc or "No description found"))
        return out

    rows = _extract(latest_pages(m, SEARCH_PREFIX), per_page, _RESULTS)
    best = rows.groupBy("URL").agg(
        F.min_by(F.struct("Title", "Description"), F.struct("page_id", "position")).alias("_r")
    )
    return best.select("_r.Title", "URL", "_r.Description")


# ------------------------------------------------------------ ranked lists

_RANKED = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("title", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("rating", T.DoubleType()), T.StructField("_year_text", T.StringType()),
])
_RANK_PREFIX = re.compile(r"^\d+\.\s")
_DIGITS = re.compile(r"\d+")
_NUMBER = re.compile(r"\d+(?:[.,]\d+)?")


def ranked_list(m: Marketplace, year_filter: bool = True) -> DataFrame:
    """Title, year and rating of each item of stored ranked-list pages."""

    def per_page(pid, url, root):
        out = []
        for pos, item in enumerate(root.find_all("li", "rank-item"), start=1):
            h3 = item.find("h3")
            title = _RANK_PREFIX.sub("", h3.text(), count=1) if h3 is not None else None
            ys = item.find("span", "rank-year")
            rs = item.find("span", "rank-rating")
            ytext = ys.text() if ys is not None else ""
            y = _DIGITS.search(ytext)
            r = _NUMBER.search(rs.text()) if rs is not None else None
            out.append((pid, pos, title, int(y.group()) if y else None,
                        float(r.group().replace(",", ".")) if r else None, ytext))
        return out

    rows = _extract(latest_pages(m, RANKING_PREFIX), per_page, _RANKED)
    if year_filter:
        yt = F.col("_year_text")
        rows = rows.where(yt.contains("199") | yt.contains("200") | yt.contains("201"))
    return rows.drop("_year_text")


# ---------------------------------------------------------------- products

_PRODUCTS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("price", T.StringType()),
    T.StructField("description", T.StringType()),
])


def parse_price(price):
    """'R$ 1.234,56' -> 1234.56 as decimal(12,2); NULL when empty or not a number."""
    cleaned = F.regexp_replace(F.regexp_replace(price, r"(?U)R\$|\s|\.", ""), ",", ".")
    return F.when(cleaned.rlike(r"^-?\d+(\.\d+)?$"), cleaned).try_cast("decimal(12,2)")


def products_of(pages: DataFrame) -> DataFrame:
    """One record per page that has a ``name`` and a ``cmp-price-price`` element."""

    def per_page(pid, url, root):
        name = root.find(cls="name")
        price = root.find(cls="cmp-price-price")
        if name is None or price is None:
            return []
        text = root.find(cls="text")
        desc = text.text() if text is not None else "No description available"
        return [(pid, url, name.text(), price.text(), desc)]

    rows = _extract(pages, per_page, _PRODUCTS)
    return rows.select("url", "page_id", "title", "price", "description",
                       parse_price(F.col("price")).alias("price_amount"))


def extract_products(m: Marketplace) -> DataFrame:
    """Product records of the latest fetch of every stored product page."""
    return products_of(latest_pages(m))


# ------------------------------------------------------------------ brands

_SLUGS = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("brand", T.StringType())])


def _last_segment(href: str) -> str | None:
    """The last part of a link's path; None for a link without one, or a malformed link."""
    try:
        parts = [p for p in urlparse(href).path.split("/") if p]
    except ValueError:
        return None
    return parts[-1] if parts else None


def brand_index(m: Marketplace, base_url: str = SHOP) -> DataFrame:
    """Distinct brand slugs of the index pages with their brand page URL."""

    def per_page(pid, url, root):
        out = []
        for node in root.find_all("div", "tag"):
            if "data-item-name" in node.attrs and node.attrs["data-item-name"]:
                out.append((pid, node.attrs["data-item-name"]))
        for holder in root.find_all(cls="brands-list"):
            for a in holder.find_all("a"):
                slug = _last_segment(a.attrs.get("href") or "")
                if slug:
                    out.append((pid, slug))
        return out

    slugs = _extract(latest_pages(m, BRAND_INDEX_PREFIX), per_page, _SLUGS).select("brand").distinct()
    return slugs.select("brand", F.concat(F.lit(base_url), F.col("brand")).alias("brand_url"))


_BRAND_LINKS = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("brand_url", T.StringType()), T.StructField("link_url", T.StringType()),
])


def _product_links(limit: int):
    """The first links to products of a brand page."""
    return lambda pid, url, root: [(pid, url, link) for link in _links(url, root, "product-block")[:limit]]


_MISSING = T.StructType([T.StructField("page_id", T.LongType()), T.StructField("missing", T.StringType())])


def catalog_gaps(m: Marketplace) -> DataFrame:
    """Linked product pages that give no catalogue record: ``url, reason, linking_pages, last_status``.

    ``reason`` is ``not fetched``, ``fetch failed``, ``unreadable`` (the page
    can't be parsed), ``no title`` or ``no price``, whichever comes first.
    """

    def missing(pid, url, root):
        return [(pid, "no title" if root.find(cls="name") is None else "no price" if root.find(cls="cmp-price-price") is None else None)]

    links = reliable_checkpoint(extract_links(m).groupBy(F.col("link_url").alias("url")).agg(
        F.count_distinct("page_id").alias("linking_pages")))
    read = _read(latest_pages(m, urls=links), missing, _MISSING).select(
        "page_id", F.when(F.col("failure").isNotNull(), "unreadable").otherwise(F.col("missing")).alias("missing"))
    fetches = m.pages.groupBy("url").agg(F.max_by("http_status", F.struct("fetched_at", "page_id")).alias("last_status"))
    latest = latest_page_fetch(m).select("url", "page_id").join(read, "page_id")
    found = links.join(fetches.withColumn("_tried", F.lit(True)), "url", "left").join(latest, "url", "left")
    reason = F.when(F.col("_tried").isNull(), "not fetched").when(F.col("page_id").isNull(), "fetch failed").otherwise(F.col("missing"))
    return found.select("url", reason.alias("reason"), "linking_pages", "last_status").where("reason is not null")


def scrape_brand_catalog(m: Marketplace, limit: int = 5, base_url: str = SHOP) -> DataFrame:
    """Brands from the index, their first ``limit`` product links, one record per linked product page.

    Brands and links are stored once they are known, so that only brand pages
    and linked product pages are ever parsed.
    """
    brands = reliable_checkpoint(brand_index(m, base_url))
    brand_pages = latest_pages(m, urls=brands.select(F.col("brand_url").alias("url")))
    links = _extract(brand_pages, _product_links(limit), _BRAND_LINKS)
    links = reliable_checkpoint(brands.join(links, "brand_url").select("brand", "link_url"))
    products = products_of(latest_pages(m, urls=links.select(F.col("link_url").alias("url"))))
    return links.join(products.withColumnRenamed("url", "link_url"), "link_url").select(
        "brand", "title", "price", "description", F.col("link_url").alias("url"), "price_amount").distinct()


def brand_summary_of(catalog: DataFrame, base_url: str = SHOP) -> DataFrame:
    """Products per brand with the brand page URL; brands without products are absent."""
    return catalog.groupBy("brand").agg(F.count(F.lit(1)).alias("products_count")).select(
        "brand", "products_count", F.concat(F.lit(base_url), F.col("brand")).alias("url")
    )


def brand_summary(m: Marketplace) -> DataFrame:
    """Products per brand of the scraped catalogue.

    The grand total is reported as the metric ``grand_total`` of the
    observation ``brand_summary``, which query listeners receive.
    """
    return brand_summary_of(scrape_brand_catalog(m)).observe(
        "brand_summary", F.coalesce(F.sum("products_count"), F.lit(0)).alias("grand_total"))


def grand_total(summary: DataFrame) -> int:
    """Total products over all brands of a summary."""
    return int(summary.agg(F.coalesce(F.sum("products_count"), F.lit(0))).first()[0])


CATALOG_CSV_COLUMNS = ["title", "price", "description", "url", "brand"]


def folder_name(brand):
    return F.regexp_replace(brand, "-", "_")


def export_brand_catalog_csv(catalog: DataFrame, target: str, base_url: str = SHOP) -> DataFrame:
    """Write one headered UTF-8 CSV folder per brand and a summary CSV under ``target``.

    Layout: ``target/brands/<slug with '-' as '_'>/part-*.csv`` and
    ``target/summary/part-*.csv``; the grand total goes to
    ``target/summary_total``. Every run replaces the output. Returns
    ``brand, folder_name, products_count`` per written folder.
    """
    spark = catalog.sparkSession
    rows = catalog.select(*CATALOG_CSV_COLUMNS).withColumn("_folder", folder_name(F.col("brand")))
    brands_dir = os.path.join(target, "brands")
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).partitionBy("_folder").csv(brands_dir)
    _rename_partition_dirs(spark, brands_dir, "_folder")
    summary = brand_summary_of(catalog, base_url)
    write_csv(summary, os.path.join(target, "summary"), single_file=True)
    total = spark.createDataFrame([(grand_total(summary),)], "total_products bigint")
    write_csv(total, os.path.join(target, "summary_total"), single_file=True)
    return summary.select("brand", folder_name(F.col("brand")).alias("folder_name"), "products_count")


def _rename_partition_dirs(spark: SparkSession, root: str, column: str) -> None:
    """Turn ``root/column=value`` folders into ``root/value`` (a metadata rename)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{column}="
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            fs.rename(status.getPath(), jvm.org.apache.hadoop.fs.Path(root, unquote(name[len(prefix):])))


def read_brand_csv(spark: SparkSession, target: str) -> DataFrame:
    """Read the per-brand CSV folders back: ``title, price, description, url, brand``.

    Every field is written quoted, so an empty price (``""``) reads back as
    an empty string; the catalogue has no NULL fields.
    """
    schema = "title string, price string, description string, url string, brand string"
    return read_csv(spark, os.path.join(target, "brands", "*"), schema)


# Reference SQL (DuckDB dialect).

LATEST_PAGE_FETCH_SQL = """
SELECT url,
  ARG_MAX(page_id, (fetched_at, page_id)) FILTER (WHERE html IS NOT NULL) AS page_id,
  MAX(fetched_at) FILTER (WHERE html IS NOT NULL) AS fetched_at,
  COUNT(*) AS fetch_count, COUNT(*) FILTER (WHERE html IS NULL) AS failed_count
FROM store_pages GROUP BY url HAVING COUNT(html) > 0
"""
