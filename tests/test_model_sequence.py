import pandas as pd

import brute
from tunesift.operators.enrich import enrich_text
from tunesift.plans.recommend import ServiceContext
from tunesift.sources.tables import Tables


def test_enrich_text_uses_prefix_and_stores_answers(spark, small, tmp_path):
    def stub(prompts):
        # Made-up model answers for the test.
        return ["主题词：测试" if p.startswith("前缀") else None for p in prompts]

    reqs = Tables(spark, small).requests.dropDuplicates(["request_id"])
    out = enrich_text(reqs, "request_id", "text", "前缀", stub, str(tmp_path / "answers"))
    rows = out.collect()
    assert len(rows) == reqs.count()
    assert all((r.answer == "主题词：测试") == (r.text is not None) for r in rows)
    prompts = {r.prompt for r in rows if r.text is not None}
    assert len(prompts) == reqs.where("text is not null").select("text").distinct().count()
    assert all(p.startswith("前缀") for p in prompts)
