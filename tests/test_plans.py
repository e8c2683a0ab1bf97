"""Test the physical plans used at scale, where no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from placemill.jobs import JOBS
from tests.support import get_final_plan, session_settings


@pytest.fixture
def plan_of(spark, awkward):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield lambda job: get_final_plan(JOBS[job](spark, awkward.folder))


@pytest.mark.parametrize("job", ["og_facts", "body_rating_price", "fact_conflicts"])
def test_per_page_field_extraction_does_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


@pytest.mark.parametrize(
    "job",
    ["catalogue_completeness", "parser_agreement", "crawl_diff", "listing_rank_moves"],
)
def test_pages_are_parsed_once_and_before_any_shuffle(plan_of, job):
    plan = plan_of(job)
    (parser_subplan,) = re.findall(r"MapInArrow.*?FileScan", plan, re.DOTALL)
    assert "Exchange" not in parser_subplan
    assert not re.search("Broadcast|Cartesian|EvalPython|SinglePartition", plan)


@pytest.mark.parametrize("job", ["crawl_walk", "top_places", "first_errors"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(job)
    )


def test_pagers_are_extracted_before_the_only_shuffle(plan_of):
    post_shuffle_plan, _ = plan_of("pager_discovery").split("Exchange hashpartitioning")
    assert not re.search("Window|Generate|lambdafunction", post_shuffle_plan)


@pytest.mark.parametrize(
    "job", ["folder_reconcile", "place_redirects", "approx_fetch_quantiles"]
)
def test_unused_page_body_columns_are_pruned(plan_of, job):
    assert not re.search("ReadSchema.*(content|body):", plan_of(job))


@pytest.mark.parametrize(
    "job",
    ["crawl_to_catalogue", "catalogue_preview", "page_kind_model", "place_history"],
)
def test_page_bodies_are_bloom_filtered_before_any_shuffle(
    spark, plan_of, awkward, tmp_path, monkeypatch, job
):
    def find_unfiltered_scans(node, shuffled=False):
        """Yield scans whose page bodies are shuffled without first passing a Bloom filter."""
        has_bodies = re.search(r"\b(html|content|body)#", node.output().toString())
        shuffled = (shuffled or node.nodeName() == "Exchange") and bool(has_bodies)
        if node.nodeName().startswith("Scan") and shuffled:
            yield node.simpleString(99)
        shuffled &= "_word" not in node.simpleString(99)
        for index in range(node.children().size()):
            yield from find_unfiltered_scans(node.children().apply(index), shuffled)

    def parquet_spy(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan())
        original_parquet(writer, path)

    plans = []
    original_parquet = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    runs = [(str(tmp_path),)] * 2 if job == "place_history" else [()]
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for output_args in runs:
            result_df = JOBS[job](spark, awkward.folder, *output_args)
            plans.append(result_df._jdf.queryExecution().executedPlan())
    assert [scan for plan in plans for scan in find_unfiltered_scans(plan)] == []
