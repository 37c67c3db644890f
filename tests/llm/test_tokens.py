"""Word-wise encoding against the tokenizer's own ids of whole texts. All texts are made up."""

import os
import random
import struct

import pyarrow as pa
import pytest

from millstream.llm.tokens import WordEncoder

# Case, combining marks, white space and special tokens that change ids when words are respelt carelessly.
ODD = [
    "The", "the", "THE", "Été", "e\u0301", "J\u030c", "q\u0301", "İ", "ΑΣ", "\u0958", "\ufb2a", "\u1100\u1161", "\u212b",
    "x²", "12", "it's", "IT'S", ".", ",", "..", "!!", "$$$", "_", "<|endoftext|>", "<|ENDOFTEXT|>",
    " ", " ", "\n", "\t", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000", "\u200b", "\U0001f600",
]


class Counted:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.own, self.texts = tokenizer, 0

    def encode(self, text, **options):
        self.texts += 1
        return self.own.encode(text, **options)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.own.encode_batch_fast(texts, **options)


@pytest.fixture
def encoder():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep=500)
    encoder._tokenizer = Counted(encoder._tokenizer)
    return encoder


def test_ids_of_odd_texts_are_the_tokenizers(encoder):
    own = random.Random(3)
    for _ in range(10):
        texts = ["", *("".join(own.choices(ODD, k=own.randint(0, 20))) for _ in range(300))]
        expected = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in encoder._tokenizer.own.encode_batch(texts, add_special_tokens=False)]
        assert encoder.ids(pa.array(texts)).to_pylist() == expected


def test_new_words_are_encoded_together_and_known_ones_not_again(encoder):
    own = random.Random(4)
    new = ["".join(own.choices("abcdefgh", k=9)) for _ in range(400)]
    encoder.ids(pa.array([" ".join(new)]))
    assert encoder._tokenizer.texts <= 10
    before = encoder._tokenizer.texts
    encoder.ids(pa.array([" ".join(new).upper() + "!"]))
    assert encoder._tokenizer.texts <= before + 1
