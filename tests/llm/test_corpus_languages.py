"""The language stage without labelled texts (texts made up for the tests)."""

import corpus_pipeline
from tests.llm.rows import frame


def test_texts_stay_when_no_language_is_known(spark):
    rows = [(0, "Some words", None, None), (1, "12 ! 3", None, None), (2, None, None, None), (3, "中文", None, None)]
    found = corpus_pipeline.identify_language(spark, frame(spark, rows), "").collect()
    assert {r.doc_id: r.lang for r in found} == {0: "und", 3: "und"}
