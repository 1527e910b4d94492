"""Fetched web pages: page kinds, latest-fetch selection and parsing on executors.

``web_pages(url, html, week, fetched_at)`` holds raw fetches. Page kinds are
told apart by URL with JVM-side expressions, so filters on kind run before
any Python. One ``mapInArrow`` pass picks the elements that
``page_elements.PAGES`` names; all else is left to DataFrame functions.

At scale the HTML column is by far the widest, so the jobs parse first (a
narrow, per-partition step) and only then shuffle the small extracted rows
to pick the latest fetch per page. HTML is shuffled only where an input has
fewer partitions than the cluster has cores (``spread``).
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructField, StructType

from pitchlake.functions import html as html_module
from pitchlake.functions import page_elements
from pitchlake.functions.page_elements import PAGES, Field

SITE = "https://www.footy-data.test"

MATCH_TABS = {"stats": "stats", "lineups": "lineups", "recap": "recap", "match+info": "match_info"}


def _path(url: Column) -> Column:
    return F.try_parse_url(url, F.lit("PATH"))


def _kind_conditions(url: Column, site: str) -> dict[str, Column]:
    """One predicate per page kind; the kinds are disjoint by address."""
    path = _path(url)
    tab = F.try_parse_url(url, F.lit("QUERY"), F.lit("tab"))
    team = F.try_parse_url(url, F.lit("QUERY"), F.lit("team"))
    is_match = path.rlike("^/en/match/[^/]+/[^/]+$")
    conds = {"fixture_list": url == F.lit(f"{site}/en/matches")}
    for tab_value, name in MATCH_TABS.items():
        conds[name] = is_match & (tab == F.lit(tab_value))
    conds["squad"] = (path == F.lit("/en/players")) & team.isNotNull()
    conds["club"] = path.rlike("^/en/clubs/[^/]+/overview$")
    conds["profile"] = path.rlike("^/en/players/[^/]+/[^/]+/overview$")
    return conds


def page_kind(url: Column, site: str = SITE) -> Column:
    """Page kind from the address alone; ``other`` when it is none of the known kinds."""
    kind = None
    for name, cond in _kind_conditions(url, site).items():
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    return kind.otherwise(F.lit("other"))


def is_kind(url: Column, kind: str, site: str = SITE) -> Column:
    """Whether an address is of one page kind, as a single direct predicate."""
    return F.coalesce(_kind_conditions(url, site)[kind], F.lit(False))


def path_segment_from_end(url: Column, n: int) -> Column:
    """The n-th path segment from the end (1 = last) of an address, query removed."""
    path = F.regexp_replace(url, r"[?#].*$", "")
    return F.try_element_at(F.split(path, "/"), F.lit(-n))


def is_blank(html: Column) -> Column:
    """NULL, empty or only white space; stops at the first visible character."""
    return html.isNull() | ~html.rlike(r"(?U)\S")


def with_kind(pages: DataFrame, site: str = SITE) -> DataFrame:
    return pages.withColumn("kind", page_kind(F.col("url"), site))


def pages_of_kind(pages: DataFrame, kind: str, site: str = SITE, non_blank: bool = True) -> DataFrame:
    """Rows of one page kind; blank fetches dropped unless asked for."""
    out = pages.where(is_kind(F.col("url"), kind, site)).withColumn("kind", F.lit(kind))
    if non_blank:
        out = out.where(~is_blank(F.col("html")))
    return out


def elements_type(kind: str) -> StructType:
    """The type of the values picked from a page of ``kind``."""

    def of(field: Field) -> DataType:
        return ArrayType(StringType()) if field.every else StringType()

    return StructType([
        StructField(name, of(what) if isinstance(what, Field)
                    else ArrayType(StructType([StructField(f, of(field)) for f, field in what.fields.items()])))
        for name, what in PAGES[kind].items()
    ])


def page_elements_of(pages: DataFrame, kinds: list[str], keep: list[str]) -> DataFrame:
    """The ``keep`` columns of every page, ``usable``, and a struct of its elements for each of ``kinds``.

    ``pages`` has a column ``kind``; structs of other kinds are NULL. ``usable``
    tells whether the page holds what its kind needs. A page that cannot be
    read never fails the job: it has no elements and is not usable.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = StructType([*pages.select(*keep).schema.fields, StructField("usable", BooleanType()),
                             *[StructField(k, elements_type(k)) for k in kinds]])
    arrow_schema = to_arrow_schema(out_schema)
    cloudpickle.register_pickle_by_value(html_module)
    cloudpickle.register_pickle_by_value(page_elements)
    elements = page_elements.elements

    def read(page, kind):
        try:
            return elements(page, kind, kind in kinds)
        except Exception:
            return None, False

    def run(batches, rows=256):
        import pyarrow as pa

        for whole in batches:
            for start in range(0, whole.num_rows, rows):  # the trees of few pages at a time
                batch = whole.slice(start, rows)
                page_kinds = batch.column("_kind").to_pylist()
                found = [read(page, kind) for page, kind in zip(batch.column("_html").to_pylist(), page_kinds, strict=True)]
                columns = [batch.column(c).cast(arrow_schema.field(c).type) for c in keep]
                columns.append(pa.array([usable for _, usable in found], pa.bool_()))
                for k in kinds:
                    own = [values if kind == k else None for (values, _), kind in zip(found, page_kinds, strict=True)]
                    columns.append(pa.array(own, arrow_schema.field(k).type))
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return spread(pages.select(*keep, F.col("html").alias("_html"), F.col("kind").alias("_kind"))).mapInArrow(run, out_schema)


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy step at least one partition per core.

    Large inputs already arrive in many splits and pass through untouched;
    only an input with fewer partitions than the cluster has cores (one
    small file) is redistributed round-robin first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
