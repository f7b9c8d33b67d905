"""Long runs of one kind of character, which must give the ids of the vocabulary's own library.  The texts are made up."""

import os

import pytest
from tokenizers import Tokenizer

from intake.llm import token_counts, tokens

LONG = [" " * 2_000_000, "\n" * 2_000_000, "x" * 2_000_000, "a" + " " * 1_000_000 + "b", "a" + "\r\n" * 20_000 + "!" + " " * 30_000,
        "\x1f" * 20_000 + " " * 9_999 + "é", " " * 10_000 + "1\t" + "\t " * 10_000 + "'s", "a" + "\n" * 10_001 + " b" + " " * 10_000]


@pytest.mark.parametrize("case", range(len(LONG)))
def test_long_runs(case):
    known = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    known.encode_special_tokens = True
    ids = tokens.encode(LONG[case], tokens.ranks_path())
    assert ids == known.encode(LONG[case], add_special_tokens=False).ids
    starts, ends = token_counts.token_spans(LONG[case], tokens.ranks_path())
    assert len(starts) == len(ids) and (starts[0], ends[-1]) == (0, len(LONG[case]))
