"""Test detection of synthetic benchmark questions, both verbatim and reparameterised."""

import pytest
from pyspark.sql.functions import col

from marketloom.llm import decontamination
from marketloom.llm.corpus import SCHEMAS
from marketloom.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    build_template,
)
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_TEXTS, random_text

_TEMPLATE = (
    "{} walks {} to see {}, then {} walks {} to see {}. How far has {} walked in all?"
)
_QUESTION = _TEMPLATE.format("Alice", "3 km", "Bob", "Bob", "12 km", "Alice", "Alice")
_TITLE = "The Seven Wonders Of The Ancient World Ranked By Height"
_SHORT = "name the longest river in europe"


@pytest.fixture(scope="module")
def benchmark(rows):
    items = [
        (1, _QUESTION),
        (1, _QUESTION),
        (2, _TITLE),
        (3, _SHORT),
        (4, "Yes, no."),
        (5, None),
        (6, ""),
    ]
    return rows(
        SCHEMAS["benchmark"], *items, (None, random_text(1000, 60)), (8, _SHORT)
    )


def test_numbers_units_and_names_become_typed_placeholders(rows):
    df = rows("text string", ("Zoë paid 1,204.50 dollars for two KG of tea in a day.",))
    expected = "<name> paid <number> <unit> for <number> <unit> of tea in a day"
    assert_rows(df.select(build_template(col("text"))), [(expected.split(),)])


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_flags_benchmark_variants_but_not_clean_documents(
    documents, benchmark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", max_broadcast)
    cases = [
        (
            f"{random_text(2000, 20_000)} {_QUESTION} {random_text(2001, 50)}",
            1,
            1,
            False,
        ),
        (_QUESTION.upper().replace(" ", "!!\n"), 1, 1, False),
        (_QUESTION.lower() * 2, 1, 1, False),
        (
            _TEMPLATE.format(
                "Zoë", "seven miles", "Omar", "Omar", "1.5 miles", "Zoë", "Zoë"
            ),
            1,
            1,
            True,
        ),
        (
            _TEMPLATE.format("Ann", "3 km", "Ben", "Cy", "4 miles", "Di", "Ed"),
            0,
            None,
            None,
        ),
        (_TITLE, 1, 2, False),
        ("Ten Nine Other Words That Begin With Capital Letters Too", 0, None, None),
        (f"Quiz: {_SHORT}.", 2, 3, False),
        (" ".join(random_text(1000, 60).split()[20:33]), 1, None, False),
        (" ".join(random_text(1000, 60).split()[20:32]), 0, None, None),
        *(
            (text, 0, None, None)
            for text in [*EDGE_CASE_TEXTS, "Yes, no.", "1 2 3 4 5 6 7 8 9"]
        ),
    ]
    actual = flag_contaminated(
        documents(*((n, case[0]) for n, case in enumerate(cases))), benchmark
    ).drop("coverage")
    assert_rows(actual, [(n, case[1] > 0, *case[1:]) for n, case in enumerate(cases)])


def test_drops_contaminated_rows_and_preserves_columns(documents, benchmark):
    clean_rows = [(1, "a clean text", "en"), (1, "a clean text", "en"), (None, None)]
    docs = documents(*clean_rows, (1, _QUESTION), (None, _QUESTION), (None, _QUESTION))
    assert_rows(drop_contaminated(docs, benchmark), documents(*clean_rows))


def test_empty_inputs_produce_no_matches(documents, rows, benchmark):
    assert flag_contaminated(documents(), benchmark).isEmpty()
    assert (
        drop_contaminated(documents((1, _QUESTION)), rows(SCHEMAS["benchmark"])).count()
        == 1
    )


def test_matches_placeholder_values_with_different_word_counts(
    documents, rows, benchmark
):
    ann, luc = "Mary Ann", "Jean-Luc"
    multiword_question = _TEMPLATE.format(
        ann, "sixty-one miles", luc, luc, "two hundred km", ann, ann
    )
    distinct_names_question = _TEMPLATE.format(
        "Li Wei", "3 km", "Omar Said", "Eva Lind", "4 km", "Tom Hale", "Ada King"
    )
    similar_names_question = _TEMPLATE.format(
        ann, "3 km", luc, "Jean-Paul", "4 km", "Mary Jane", "Mary Lou"
    )
    texts = [
        (1, f"Then {multiword_question}"),
        (2, _QUESTION),
        (3, distinct_names_question),
    ]
    columns = ["doc_id", "n_items", "coverage", "reparameterised"]
    no_match = (0, None, None)
    actual = flag_contaminated(
        documents(*texts, (4, similar_names_question)), benchmark
    )
    assert_rows(
        actual.select(columns),
        [(1, 1, 1.0, True), (2, 1, 1.0, False), (3, *no_match), (4, *no_match)],
    )
    actual = flag_contaminated(
        documents(*texts), rows(SCHEMAS["benchmark"], (1, multiword_question))
    )
    assert_rows(
        actual.select(columns), [(1, 1, 1.0, False), (2, 1, 1.0, True), (3, *no_match)]
    )
