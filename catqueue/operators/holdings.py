"""The catalog's holdings chain and the backlog filters over it.

A holdings row links an item status to its item, holdings record (mfhd),
every bib bound to that holdings record, and the bib's text. Joins are
inner and rows are a bag: an item bound with two bibs appears twice, and a
second barcode or order line repeats the row again.

Join order: the holdings side (mfhd, bib link, bib) is joined first; it has
one row per holdings-bib pair, far fewer than items. Items then join it on
``mfhd_id``. One multi-volume holdings record may carry a large share of all
items; that single join key is split by adaptive execution's skew-join
handling (see ``catqueue.session``), so no task receives the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catqueue.operators import local_fields
from catqueue.sources.catalog import Catalog

IN_PROCESS = 22

HOLDINGS_COLUMNS = [
    "item_id", "item_status", "mfhd_id", "bib_id", "location_id", "location_name",
    "normalized_call_no", "create_date", "language", "isbn", "bib_format", "suppress_in_opac",
    "title_brief",
]


def no_call_number(c: Column) -> Column:
    """Not yet classified: NULL or '' (blanks count as a call number)."""
    return c.isNull() | (c == "")


def holdings_join(cat: Catalog, status: int | None = None, uncataloged: bool = False,
                  mfhd: DataFrame | None = None, bibs: DataFrame | None = None,
                  barcodes: bool = False) -> DataFrame:
    """item_status → item → mfhd_master → bib_mfhd → bib_text, inner joins.

    ``status`` and ``uncataloged`` filter the item-status and holdings sides
    before the joins (the backlog); ``mfhd``/``bibs`` replace those inputs
    with versions that are filtered or carry further columns, which the rows
    then have too: a fact of a bib or holdings record belongs there, because
    one of them may hold a third of all items. ``barcodes`` also requires a barcode, one
    row per barcode; it is joined on the item side, where the three
    ``item_id`` joins share one partitioning. All columns are copied
    unchanged.
    """
    records = record_bibs(cat, uncataloged, mfhd, bibs)
    items = status_items(cat, status)
    cols = HOLDINGS_COLUMNS + [c for c in records.columns if c not in HOLDINGS_COLUMNS]
    if barcodes:
        items = items.join(cat.item_barcode.select("item_id", "item_barcode"), "item_id")
        cols.append("item_barcode")
    return items.join(records, "mfhd_id").select(*cols)


def status_items(cat: Catalog, status: int | None = None) -> DataFrame:
    """Items with their statuses, or those of one status."""
    st = cat.item_status.select("item_id", "item_status")
    if status is not None:
        st = st.where(F.col("item_status") == status)
    return st.join(cat.item.select("item_id", "mfhd_id", "create_date"), "item_id")


def record_bibs(cat: Catalog, uncataloged: bool = False, mfhd: DataFrame | None = None, bibs: DataFrame | None = None) -> DataFrame:
    """Holdings records with each of their bibs."""
    mf = mfhd if mfhd is not None else cat.mfhd_master
    if uncataloged:
        mf = mf.where(no_call_number(F.col("normalized_call_no")))
    return mf.join(cat.bib_mfhd, "mfhd_id").join(bibs if bibs is not None else cat.bib_text, "bib_id")


def backlog_records(cat: Catalog, bibs: DataFrame | None = None) -> DataFrame:
    """The backlog summed up per holdings record and bib: its number of
    ``rows`` and the ``oldest`` item. Items are counted before they meet their
    bibs, so a record with very many of them is one row of the join."""
    items = status_items(cat, IN_PROCESS).groupBy("mfhd_id").agg(F.count(F.lit(1)).alias("rows"), F.min("create_date").alias("oldest"))
    return items.join(record_bibs(cat, uncataloged=True, bibs=bibs), "mfhd_id")


def backlog_rows(cat: Catalog, **kw) -> DataFrame:
    """The uncataloged backlog: In Process items whose holdings has no call number."""
    return holdings_join(cat, status=IN_PROCESS, uncataloged=True, **kw)


def unsuppressed(df: DataFrame) -> DataFrame:
    """Bibs visible in the public catalog: suppress flag exactly 'N'."""
    return df.where(F.col("suppress_in_opac") == "N")


def barcode_join(df: DataFrame, item_barcode: DataFrame) -> DataFrame:
    """Require a barcode; an item with two barcodes gives two rows."""
    return df.join(item_barcode.select("item_id", "item_barcode"), "item_id")


def in_item_range(df: DataFrame, first: int = 0, last: int = 0) -> DataFrame:
    """Inclusive item id range; both bounds 0 means no restriction."""
    if first == 0 and last == 0:
        return df
    return df.where(F.col("item_id").between(F.lit(first), F.lit(last)))


def candidate_base(cat: Catalog, locations: DataFrame | None = None) -> DataFrame:
    """Backlog rows eligible for picklists, before any profile test.

    Status 22, no call number, bib unsuppressed, no local 902$a, and one row
    per barcode. ``locations`` (a one-column table of location ids, small
    and broadcast by the caller) prunes holdings records before the chain.
    """
    mf = cat.mfhd_master
    if locations is not None:
        mf = mf.join(locations, "location_id", "left_semi")
    bibs = local_fields.drop_marked(unsuppressed(cat.bib_text), cat.bib_field)
    return backlog_rows(cat, mfhd=mf, bibs=bibs, barcodes=True)
