"""Quality rules on small corpora with known answers."""

import random

from stagemart.llm.quality_rules import judge, learn_references


def test_text_without_common_words_is_no_prose(spark):
    # Made up for the test: English-like prose, and one list of the same words without any common ones.
    draw = random.Random(5)
    rare = [f"{a}{b}{c}" for a in ("bor", "gal", "min", "tur") for b in ("da", "le", "ri", "so") for c in ("ck", "nd", "st", "m")]
    common = "the of and to in is that it was for with".split()
    prose = [" ".join(draw.choice(common if draw.random() < 0.3 else rare) for _ in range(draw.randint(100, 120))) for _ in range(200)]
    listed = " ".join(draw.choice(rare) for _ in range(110))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate([listed, *prose])], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in judge(docs, learn_references(docs)).collect()}
    assert len(found) == 201 and not found[0].base_failed and not found[0].kept
    assert sum(r.kept for r in found.values()) >= 190
    assert all(r.kept for r in judge(docs, {}).collect())
