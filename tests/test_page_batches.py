import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skylark.operators import links as L
from skylark.queries import links
from skylark.session import BATCH_BYTES


@pytest.mark.parametrize("query", [
    links.incremental_adjacency_merge,
    links.search_index_job,
    links.rank_pages_concat_job,
    links.dump_page_ranks,
    links.merge_pages_pick_one,
    links.dangling_pages,
])
def test_long_pages_reach_the_parser_in_small_batches(spark, scratch, monkeypatch, query):
    # Made-up parsers that tell the size of their batch as a link and as a word.
    @F.arrow_udf("array<string>")
    def hrefs(markup: pa.Array) -> pa.Array:
        return pa.array([[f"./a/batch{markup.nbytes}.html"]] * len(markup), pa.list_(pa.string()))

    @F.arrow_udf("string")
    def text(markup: pa.Array) -> pa.Array:
        return pa.array([f"batch{markup.nbytes}"] * len(markup), pa.string())

    monkeypatch.setattr(L, "content_hrefs_column", hrefs.asNondeterministic())
    monkeypatch.setattr(L, "content_text_column", text.asNondeterministic())
    page = F.concat(F.lit("p"), F.col("id"), F.lit(":"), F.repeat(F.lit("x"), F.lit(1 << 20)))
    spark.range(0, 12, 1, 1).select(F.lit("a").alias("dump_file"), page.alias("line")).write.parquet(
        f"{scratch}/page_dump.parquet")
    rows = str(query(spark, scratch).collect())
    sizes = [int(part.split("'")[0]) for part in rows.split("batch")[1:]]
    assert sizes and max(sizes) <= BATCH_BYTES + (2 << 20)
