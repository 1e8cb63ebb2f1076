from __future__ import annotations

import random

import pytest

# Invented words for made-up texts; ties, repeats and odd characters are added on purpose.
WORDS = {"en": "the and of thing shore water in is letter north with".split(),
         "fr": "le la et être façon château une très déjà où avec".split(),
         "de": "der und ist über straße wasser mit nicht größe zeit ein".split()}
ODD_TEXTS = [None, "", " ", "\n\t\n", "!!!", "a", "Zß İ ſ K", "one two", "one two three",
             "ONE two\u00a0three", "\u3000x\u2003y ", "naïve 🙂👍🏽 text", "x\x0by\x1cz", "0 1 2",
             "same same same same same same same same same same same same", "tail\n" * 9]


@pytest.fixture(scope="session")
def make_docs(spark):
    """A function making ``documents`` rows: invented prose with copies and odd texts, extra
    columns, null languages and sources, and one very long text."""
    def make(n: int = 60, seed: int = 1):
        rng = random.Random(seed)
        rows = []
        for i in range(n):
            lang = rng.choice(list(WORDS))
            text = " ".join(rng.choice(WORDS[lang]) for _ in range(rng.choice([3, 12, 40, 200])))
            rows.append((i, *(rows[-1][1:] if i % 7 == 6 else (text, lang))))
        rows += [(n + k, text, None) for k, text in enumerate(ODD_TEXTS)]
        rows.append((n + len(ODD_TEXTS), " ".join(rng.choice(WORDS["en"]) for _ in range(60_000)), "en"))
        return spark.createDataFrame(
            [(i, t, lang, None if i % 11 == 0 else f"s{i % 4}", len(t or ""), "extra", 0.5)
             for i, t, lang in rows],
            "doc_id long, text string, lang string, source string, n_chars long, "
            "shard string, score double").repartition(5)

    return make


@pytest.fixture(scope="session")
def docs(make_docs):
    return make_docs().cache()


@pytest.fixture(scope="session")
def texts(docs) -> dict[int, str | None]:
    return dict(docs.select("doc_id", "text").collect())
