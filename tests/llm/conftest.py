from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of synthetic corpus tables with nulls, ties, duplicates and extreme lengths."""
    base = corpus.generate_prose(300, seed=1)
    texts = [
        *corpus.edge_case_texts(),
        base,
        base,
        f" {base}",
        base.upper(),
        corpus.replace_random_words(base, 3, 1),
    ]
    texts += [corpus.generate_prose(20 * n, seed=n) for n in range(2, 30)]
    ids = [(-1) ** n * n * 2**55 for n in range(len(texts))]
    labels = [(ids[n], [0, 1, None][n % 3], [0, None][n % 2]) for n in range(20)]
    # Synthetic chat turns.
    turns = [
        *[(1, 0, "user", "hi"), (1, 0, "user", "hi"), (1, None, "assistant", "last")],
        *[
            (1, 1, "assistant", None),
            (1, 1, "assistant", "b"),
            (1, 700, None, "[TEXT]"),
        ],
        *[
            (2, -3, "tool[/ROLE]", "<\\s>"),
            (2, 5, "system", ""),
            (3, 0, "assistant", "😀</s><"),
        ],
    ]
    docs = corpus.document_table(texts, ids)
    return corpus.write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels, turns)


@pytest.fixture(params=["sample", "odd"])
def any_corpus(request: pytest.FixtureRequest, data_root: Path, odd_corpus: str) -> str:
    """Parametrize a test over the sample and edge-case corpora."""
    return odd_corpus if request.param == "odd" else str(data_root / "sf0.01")
