"""Approximate jobs stay inside their stated error bounds against exact counts."""

import os
from collections import Counter
from tagpulse.plans.trending import running_tokens
from tagpulse.sources.topic import landed_topic


def test_small_summary_still_bounded(spark, data_dir, scratch):
    """With fewer counters than tags the summary must subtract, and the bound still holds."""
    from tagpulse.streaming import trends
    from tagpulse.streaming.runner import run_to_end
    from tagpulse.sources.topic import landed_topic_stream

    base = os.path.join(data_dir, "sf0.01")
    tokens = running_tokens(landed_topic_stream(spark, base))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    run_to_end(trends.start_heavy_hitters(tokens, out, ckpt, capacity=20, k=5))
    exact = Counter({r["tag"]: r["count"] for r in running_tokens(landed_topic(spark, base)).groupBy("tag").count().collect()})
    total = sum(exact.values())
    for r in trends.heavy_hitter_final(spark, out).collect():
        assert exact[r["tag"]] <= r["n_est"] <= exact[r["tag"]] + total / 21
