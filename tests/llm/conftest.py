import random
import re

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts():
    """Texts made up for the tests, with copies, near copies, odd characters and sizes."""
    draw = random.Random(5)
    words = ["".join(draw.choice("aeioustrnl") for _ in range(draw.randint(1, 9))) for _ in range(400)]
    prose = lambda n: "\n".join(" ".join(draw.choices(words, k=15)) + "." for _ in range(n))
    texts = [prose(draw.randint(1, 30)) for _ in range(60)]
    texts += [None, "", " \n\t ", "\n\n", "one", "two words", "É ß 😀 日本語 𝒳", "x" * 30_000, "a a a a a a\na a a\na a a", "<|endoftext|> <b>#*$%&|</b>"]
    texts += [texts[0], texts[0].upper(), texts[0] + " more", texts[1].replace("a", "A"), texts[2], texts[2], None, ""]
    texts.append(prose(900))
    return texts


@pytest.fixture(scope="session")
def rows():
    return [(3 * i + 1, t, "en", None if i % 9 == 0 else f"s{i % 4}", len(t or "")) for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def texts(rows):
    return {row[0]: row[1] or "" for row in rows}


@pytest.fixture(scope="session")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
