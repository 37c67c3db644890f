"""Token counts of whole texts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists all vocabulary pieces in a part of the text.
Dynamic programming over their ends carries the best score and the number of
pieces on that path. Texts are cut where no piece can span the cut, mostly into
words with the spaces before them, so each part is worked out once per task.
"""

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millstream.llm.tables import text_or_empty

WORD_START = "▁"
# How far an unknown character scores below the worst piece.
_UNKNOWN_PENALTY = 10.0


@dataclass
class UnigramVocabulary:
    """Text pieces with their scores. With `byte_fallback` an unknown character counts one token per UTF-8 byte."""

    scores: dict[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """The pieces that stand for text; control, unknown and byte pieces are left out."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        text = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        return cls({model.id_to_piece(i): model.get_score(i) for i in text}, any(model.is_byte(i) for i in ids))


class PartCounts(dict):
    """(pieces, score) of each part of a text on its best path.

    Among equal scores the longest last piece wins, and runs of unknown
    characters are one token unless they fall back to bytes.
    """

    def __init__(self, vocabulary: UnigramVocabulary):
        super().__init__()
        import ahocorasick

        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._single = {p for p in vocabulary.scores if len(p) == 1}
        self._unknown = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._bytes = vocabulary.byte_fallback
        self._parts = _parts(vocabulary)

    def of_text(self, text: str) -> tuple[int, float]:
        """(pieces, score) of a whole text, white space included."""
        if not text:
            return 0, 0.0
        found = [self[part] for part in self._parts.findall(WORD_START + text.replace(" ", WORD_START))]
        return sum(n for n, _ in found), float(sum(s for _, s in found))

    def __missing__(self, text: str) -> tuple[int, float]:
        ending: list[list[tuple[int, float]]] = [[] for _ in range(len(text) + 1)]
        for last, piece in self._pieces.iter(text):
            ending[last + 1].append(piece)
        # For each position: score, pieces, and whether the path ends in an unknown character.
        best = [(0.0, 0, False)]
        for end in range(1, len(text) + 1):
            score, length = -float("inf"), 0
            for n, own in sorted(ending[end], reverse=True):
                if best[end - n][0] + own > score:
                    score, length = best[end - n][0] + own, n
            character = text[end - 1]
            if character not in self._single and best[end - 1][0] + self._unknown > score:
                _, count, open_run = best[end - 1]
                more = len(character.encode("utf-8", "surrogatepass")) if self._bytes else int(not open_run)
                best.append((best[end - 1][0] + self._unknown, count + more, True))
            else:
                best.append((score, best[end - length][1] + 1, False))
        self[text] = found = (best[-1][1], best[-1][0])
        return found


def _parts(vocabulary: UnigramVocabulary) -> re.Pattern:
    """Matches the parts of a text that no piece, and no run of unknown characters, reaches across."""
    if any(WORD_START in piece.lstrip(WORD_START) for piece in vocabulary.scores) or WORD_START not in vocabulary.scores:
        return re.compile("(?s).+")
    # Bytes of unknown characters count one by one, so line breaks and tabs without a piece are parts of their own.
    alone = "".join(c for c in "\n\t" if vocabulary.byte_fallback and not any(c in piece for piece in vocabulary.scores))
    return re.compile(f"{WORD_START}*[^{WORD_START}{alone}]+|{WORD_START}+" + (f"|[{alone}]" if alone else ""))


def token_counts(docs: DataFrame, vocabulary: UnigramVocabulary | None = None) -> DataFrame:
    """doc_id, n_words, n_tokens and score (of the best path) for every document.

    Words are what white space separates; tokens cover the white space too.
    Null and empty texts have no tokens.
    Repeated rows are counted alike, an empty table gives an empty result, and
    other columns are ignored. `vocabulary` defaults to piece_bpe_32k.model in
    the folder that TOKENIZER_DIR names.
    """
    pieces = vocabulary or UnigramVocabulary.from_sentencepiece(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))

    @F.pandas_udf("n_words long, n_tokens long, score double")
    def counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = PartCounts(pieces)
        for texts in batches:
            rows = []
            for text in texts:
                if len(known) > 400_000:
                    known.clear()
                rows.append((len(text.split()), *known.of_text(text)))
            yield pd.DataFrame(rows, columns=["n_words", "n_tokens", "score"])

    return docs.select("doc_id", counts(text_or_empty()).alias("of")).select("doc_id", "of.*")
