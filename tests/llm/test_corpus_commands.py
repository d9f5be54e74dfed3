"""Test the corpus CLI commands, chained so that each reads the previous command's output."""

import pytest
from pyspark.errors import AnalysisException

from chandlery.llm.cli import main
from chandlery.session import create_small_df
from tests.llm.corpus import collect_by_id, documents, generate_text


def test_commands_chain_from_raw_documents_to_tokens_and_back(spark, tmp_path):
    first = generate_text(200, 1)
    second = generate_text(60, 2)
    third = generate_text(60, 3)
    footer = generate_text(25, 4)
    # The email address and password are synthetic test data.
    sensitive_text = f"{third} ann@mail.example password=made-up"
    texts = [
        *[f"{first}\n{footer}"] * 2,
        f"{first} kalo\n{footer}",
        f"{second}\n{footer}",
    ]
    docs = documents(spark, [*texts, sensitive_text, "123"], ["xx"] * 6, ["web"] * 6)
    weights = create_small_df(spark, [("web", 1.0)], "source string, weight double")
    docs.write.parquet(f"{tmp_path}/0")
    weights.write.parquet(f"{tmp_path}/weights")
    steps = [
        f"filter-languages --languages {tmp_path}/languages",
        "drop-copies",
        "drop-near-copies --min-similarity 0.9",
        "drop-passages --unit line",
        "redact-personal-data",
        "redact-credentials",
        f"mix --weights {tmp_path}/weights",
        "shard --shards 2",
        "encode",
        "decode",
    ]

    main(["learn-languages", f"{tmp_path}/0", f"{tmp_path}/languages"])
    for index, step in enumerate(steps):
        main([*step.split(), f"{tmp_path}/{index}", f"{tmp_path}/{index + 1}"])

    actual = collect_by_id(spark.read.parquet(f"{tmp_path}/{len(steps)}"))
    assert {i: row["text"] for i, row in actual.items()} == {
        1: texts[1],
        3: f"{second}\n",
        4: f"{third} [EMAIL] [ASSIGN]",
    }


def test_does_not_overwrite_existing_output_directory(spark, tmp_path):
    documents(spark, ["text"]).write.parquet(f"{tmp_path}/docs")

    with pytest.raises(AnalysisException, match="already exists"):
        main(["shard", "--shards", "2", f"{tmp_path}/docs", f"{tmp_path}/docs"])


def test_commands_for_urls_audits_and_conversations(spark, tmp_path):
    # The URLs and chat turns are synthetic test data.
    rows = [(n, n, 0, "user", "hi", "web", f"http://site{n}.test/") for n in range(3)]
    schema = (
        "doc_id long, conv_id long, turn long, role string, text string, source string"
    )
    create_small_df(spark, rows, f"{schema}, url string").write.parquet(
        f"{tmp_path}/in"
    )
    (tmp_path / "rules").write_text("block site[01].test  # two of the three")

    def run_command(command_line):
        command, *options = command_line.split()
        main([command, f"{tmp_path}/in", f"{tmp_path}/{command}", *options])
        return spark.read.parquet(f"{tmp_path}/{command}").collect()

    assert [
        row.doc_id
        for row in run_command(f"filter-urls --rules {tmp_path}/rules --block-junk")
    ] == [2]
    assert sum(row.removed for row in run_command("audit-filters")) == 3 * 120
    assert {(row.text, row.saved_tokens) for row in run_command("share-prefixes")} == {
        (None, 4),
        ("hi", 4),
    }


def test_packing_deduplicates_shared_turns_and_round_trips(spark, tmp_path):
    # Synthetic chats: a duplicate, a prefix, two branches, and one longer than a turn bucket (`lane`).
    chats = ["abc", "abc", "ab", "abd", "axc", ["a", None], "ab" + "z" * 5_000]
    rows = [
        (n, turn, "user", text)
        for n, chat in enumerate(chats)
        for turn, text in enumerate(chat)
    ]
    turns = create_small_df(
        spark, rows, "conv_id long, turn long, role string, text string"
    )
    turns.write.parquet(f"{tmp_path}/in")

    main(["pack-conversations", f"{tmp_path}/in", f"{tmp_path}/packed"])
    main(["unpack-conversations", f"{tmp_path}/packed", f"{tmp_path}/out"])

    restored = sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    assert restored == [(*row[:3], row[3] or "") for row in rows]
    assert (
        spark.read.parquet(f"{tmp_path}/packed").where("part = 'texts'").count()
        == 7 + 5_000
    )
