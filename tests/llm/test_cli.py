"""End-to-end CLI tests, from archives to a training mix. All pages and chat turns are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from hirelake.llm.cli import main
from tests.llm.texts import generate_prose, table


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that writes input tables and returns an output reader. ``@`` expands to ``tmp_path``."""

    def run_command(command, **tables):
        for name, rows in tables.items():
            table(spark, name, rows).coalesce(1).write.parquet(str(tmp_path / name))
        argv = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        main(argv)
        return lambda *columns: sorted(
            zip(*pq.read_table(argv[2], columns=list(columns)).to_pydict().values())
        )

    return run_command


def test_extracts_articles_from_archives(run):
    texts = [generate_prose(80, 0), generate_prose(80, 1), generate_prose(80, 1)]
    pages = [
        (page_id, "u", f"<nav><a href=/>Home</a></nav><article><p>{text}</article>")
        for page_id, text in enumerate(texts)
    ]
    run("write-archives @pages @archives", pages=pages)
    run("read-archives @archives @crawl --pages")
    run("fit-extractor @crawl @labeller")
    assert run("extract @crawl @texts --model @labeller")("page_id", "text") == [
        (0, texts[0]),
        (2, texts[2]),
    ]


def test_filters_and_mixes_documents(run):
    benchmark_text = generate_prose(40, 100)
    texts = [
        *(generate_prose(160, seed) for seed in range(8)),
        generate_prose(160, 8).upper(),
        f"{generate_prose(120, 9)} {benchmark_text}",
    ]
    docs = [
        (doc_id, text, "en", "ab"[doc_id % 2], len(text))
        for doc_id, text in enumerate(texts)
    ]
    run("fit-quality @documents @references", documents=docs)
    run("drop-low-quality @documents @good --model @references")
    read_clean = run(
        "drop-contaminated @good @clean --benchmark @benchmark",
        benchmark=[(1, benchmark_text)],
    )
    assert read_clean("doc_id", "text") == list(enumerate(texts[:8]))
    read_mix = run("mix @clean @mix --weight a=3 --weight b=1 --share 0.5")
    assert Counter(
        source for source, text in read_mix("source", "text") for _ in text.split()
    ) == {"a": 480, "b": 160}


def test_refuses_to_overwrite_existing_output(run, capsys):
    turns = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi")]
    read_samples = run("format-chats @conversations @samples", conversations=turns)
    with pytest.raises(SystemExit):
        run("format-chats @conversations @samples")
    assert "exists already" in capsys.readouterr().err
    assert read_samples("perspective") == [("assistant",), ("user",)]
