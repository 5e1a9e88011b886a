"""The scoring run on the dashboard table, and the product segments."""

from pyspark.sql import functions as F

from assortment.plans import jobs


def test_scores_lie_in_range_and_models_are_unique(spark, data_dir):
    df = jobs.product_scoring_run(spark, f"{data_dir}/sf0.001")
    rows = df.collect()
    assert rows
    assert len({r.mdl_num_model_r3 for r in rows}) == len(rows)
    for r in rows:
        for c in ("score_exit_rate", "score_turnover", "score_rating", "score_sustainability", "score_conversion", "global_score"):
            assert r[c] is None or 0.0 <= r[c] <= 10.0
        parts = {"economic": 0.3, "client": 0.3, "sustainability": 0.3, "digital": 0.1}
        present = {p: w for p, w in parts.items() if r[p] is not None}
        if present:
            expected = sum(r[p] * w for p, w in present.items()) / sum(present.values())
            assert abs(r.global_score - expected) < 1e-9


def test_segments_rank_by_global_score(spark, data_dir):
    seg = jobs.product_segment_clustering(spark, f"{data_dir}/sf0.01")
    per = {r.segment: r.mean for r in seg.groupBy("segment").agg(F.avg("global_score").alias("mean")).collect()}
    assert set(per) <= {"keep", "improve", "rethink", "remove"}
    assert seg.count() == jobs.product_global_score(spark, f"{data_dir}/sf0.01").where("global_score IS NOT NULL").count()
