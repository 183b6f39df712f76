"""The line labels on texts with few signs. All texts are made up for the tests."""

import random

import pytest

from plaintive.llm import line_quality


def page(seed: int, end: str) -> str:
    """Six prose lines between a menu and a footer."""
    pick = random.Random(seed)
    prose = [" ".join(f"w{pick.randrange(10 ** 6)}" for _ in range(12)) + end for _ in range(6)]
    return "\n".join(["Home | News | Contact | Login", *prose, "ALL RIGHTS RESERVED"])


@pytest.mark.parametrize("end", [".", ""])
def test_prose_is_content_with_and_without_end_marks(spark, end):
    docs = spark.createDataFrame([(i, page(i, end)) for i in range(300)], "doc_id bigint, text string")
    for salt in range(4):
        model = line_quality.fit_line_model(docs, texts=60, salt=salt)
        signs, _, _ = line_quality.lines_of(page(999, end))
        assert model.decode(signs) == [1, 0, 0, 0, 0, 0, 0, 1]
        assert line_quality.judge_documents(docs, model).filter("verdict.kept").count() == 300


def test_learning_lines_come_from_the_whole_text():
    assert line_quality.stretches([]) == []
    assert line_quality.stretches([1, 2, 3]) == [[1, 2, 3]]
    parts = line_quality.stretches(list(range(100)))
    assert [p[0] for p in parts] == [0, 30, 60, 90] and all(len(p) == 10 for p in parts)
