import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm.token_files import count_tokens, read_vocabulary, write_token_files


def brute_force(file_name, tokens, separator):
    ends = [index for index, token in enumerate(tokens) if token == separator]
    if tokens and tokens[-1] != separator:
        ends.append(len(tokens))
    starts = [0, *(end + 1 for end in ends)]
    return [
        (file_name, ordinal, start, end - start, end < len(tokens))
        for ordinal, (start, end) in enumerate(zip(starts, ends))
    ]


@pytest.mark.parametrize(
    "token_bytes, block_bytes", [(2, 2), (2, 15), (4, 64), (2, 2**20)]
)
def test_token_counts_match_sequential_scan(spark, tmp_path, token_bytes, block_bytes):
    # The other token IDs contain the separator's bytes, so a misaligned scan would find false separators.
    rng = random.Random(0)
    separator = 0x0101
    other_tokens = [0x0100, 0x0001, 7]
    tokens_by_file = {
        "mixed.bin": rng.choices([separator, *other_tokens * 4], k=400) + [separator],
        "one long 100%.bin": other_tokens * 100 + [separator],
        "unterminated.bin": [separator, separator, *other_tokens],
        "no-separator.bin": other_tokens * 20,
        "empty.bin": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes()
            + b"\x01" * name.startswith("un")
        )
    actual = count_tokens(
        spark, str(tmp_path), separator, token_bytes, block_bytes
    ).collect()
    expected = [
        row
        for name, tokens in tokens_by_file.items()
        for row in brute_force(name, tokens, separator)
    ]
    assert sorted((Path(file).name, *rest) for file, *rest in actual) == sorted(
        expected
    )


def test_texts_round_trip_using_scanned_offsets(spark, tmp_path):
    vocabulary = read_vocabulary()
    output_dir = tmp_path / "token files"
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "<|endoftext|>",
        generate_text(0, 300_000),
        " " * 1_100_000 + "end",
        "last",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, [None, *range(1, 9), *range(8, 13)])
    ).coalesce(2)
    manifest_df = write_token_files(
        docs_df, str(output_dir), vocabulary, file_bytes=1_000
    )
    offsets_df = manifest_df.join(
        count_tokens(spark, str(output_dir), vocabulary.separator, block_bytes=50_000),
        ["file", "ordinal"],
    )

    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )

    def decode_document(row):
        return encoding.decode(
            np.fromfile(
                output_dir / Path(row.file).name,
                "<u2",
                row.n_tokens,
                offset=2 * row.start,
            ).tolist()
        )

    expected = [(row[0], row[1] or "") for row in docs_df.collect()]
    assert sorted(
        ((row.doc_id, decode_document(row)) for row in offsets_df.collect()), key=str
    ) == sorted(expected, key=str)
    assert len(list(output_dir.iterdir())) > 2
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), vocabulary)


def test_empty_input_produces_no_files_or_counts(spark, tmp_path):
    assert (
        write_token_files(
            create_documents_df(spark, []), str(tmp_path / "none"), read_vocabulary()
        ).count()
        == 0
    )
    assert count_tokens(spark, str(tmp_path / "none"), 0).count() == 0
