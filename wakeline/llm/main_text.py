"""Extract article text from web pages by removing each site's template.

Every element's subtree is hashed twice: with its text, and by its layout alone. Spark counts how
many pages of a host contain each hash. The site template consists of text that recurs on many
pages, plus layouts that surround the main text on most pages, such as menus and adverts with
changing text. For hosts with too few pages, boilerplate is detected from the markup instead.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wakeline.llm.articles import article_of, surrounding_layouts
from wakeline.llm.batches import Batches, slice_batches_by_size
from wakeline.llm.html_outline import Outline
from wakeline.llm.words import ascii_lower, null_to_empty
from wakeline.operators.skew import lookup_join
from wakeline.workspace import materialize

SLICE_BYTES = 4 * 2**20

# Sentinel added to every page's subtree hashes to count pages per host. Never equals a real hash.
_ANY_PAGE = -1

_HASHES_TYPE = pa.struct(
    {
        "subtrees": pa.list_(pa.int64()),
        "main": pa.int64(),
        "layouts": pa.list_(pa.int64()),
    }
)


def detect_site_templates(
    pages: DataFrame,
    min_pages: int = 3,
    min_share: float = 0.1,
    min_layout_share: float = 0.5,
) -> DataFrame:
    """Return the ``template`` of each ``host``: the hashes of its recurring subtrees and layouts.

    A subtree must appear on at least ``min_share`` of the host's pages, and a layout must surround
    the main text on at least ``min_layout_share`` of them. Both must appear on at least
    ``min_pages`` pages. This bounds a template to a few times the size of the host's average page,
    regardless of page count. Pages whose URL has no host are excluded.
    """

    def hash_page(html: str) -> dict:
        outline = Outline(html)
        main_hash, layouts = surrounding_layouts(outline)
        subtrees = [_ANY_PAGE, *{element.subtree for element in outline.elements}]
        return {"subtrees": subtrees, "main": main_hash, "layouts": list(layouts)}

    def hash_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "html", SLICE_BYTES):
            hashes = pa.array(map(hash_page, batch["html"].to_pylist()), _HASHES_TYPE)
            yield pa.RecordBatch.from_struct_array(hashes).append_column(
                "host", batch["host"]
            )

    def count_hashes(df: DataFrame, column: str) -> DataFrame:
        hashes = df.select("host", F.explode(column).alias("hash"))
        return hashes.groupBy("host", "hash").count().where(F.col("count") >= min_pages)

    host_pages = _with_hosts(pages).where("host != ''").select("host", "html")
    schema = from_arrow_type(_HASHES_TYPE).add("host", "string")
    page_hashes = materialize(host_pages.mapInArrow(hash_batches, schema))
    counts = materialize(count_hashes(page_hashes, "subtrees"))
    is_page_count = F.col("hash") == _ANY_PAGE
    page_counts = counts.where(is_page_count).selectExpr("host", "count AS n_pages")

    def filter_frequent(hash_counts: DataFrame, threshold: float) -> DataFrame:
        joined = lookup_join(hash_counts, page_counts, ["host"], "inner")
        return joined.where(F.col("count") >= threshold * F.col("n_pages")).select(
            "host", "hash"
        )

    text_hashes = filter_frequent(counts.where(~is_page_count), min_share)
    # Skip pages whose detected main text is boilerplate: their surrounding layouts are unreliable.
    valid_pages = lookup_join(
        page_hashes, text_hashes.toDF("host", "main"), ["host", "main"], "left_anti"
    )
    template_hashes = text_hashes.union(
        filter_frequent(count_hashes(valid_pages, "layouts"), min_layout_share)
    )
    return template_hashes.groupBy("host").agg(F.collect_list("hash").alias("template"))


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of each page (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``url`` and ``text`` for each row. The full HTML is parsed, and the
    article's blocks are joined with spaces in page order. ``templates`` defaults to
    ``detect_site_templates(pages)``.

    Null, empty or boilerplate-only HTML yields empty text. A page without a host has no template.
    Duplicate rows get identical results, and an article is preserved however many copies the host
    has. Ties between candidate articles go to the first. Extra columns are ignored regardless of
    name, and empty input yields an empty result.
    """

    def extract_batches(batches: Batches) -> Batches:
        for batch in slice_batches_by_size(batches, "html", SLICE_BYTES):
            template_hashes = (
                set(template or ()) for template in batch["template"].to_pylist()
            )
            outlines = map(Outline, batch["html"].to_pylist())
            texts = pa.array(map(article_of, outlines, template_hashes), pa.string())
            yield batch.select(["page_id", "url"]).append_column("text", texts)

    templates = detect_site_templates(pages) if templates is None else templates
    joined = lookup_join(_with_hosts(pages), templates, ["host"])
    return joined.mapInArrow(extract_batches, "page_id LONG, url STRING, text STRING")


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = ascii_lower(F.regexp_extract(null_to_empty("url"), r"://([^/?#]*)", 1))
    page_id = F.col("page_id").cast("long")
    return pages.select(
        page_id, "url", host.alias("host"), null_to_empty("html").alias("html")
    )
