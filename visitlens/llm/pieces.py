"""Encoding and decoding with a merge-based sentencepiece vocabulary.

A forward pass over a word keeps, for each of its prefixes, the last piece of
the best path. That depends on the prefix alone, so the distinct words of a
batch are sorted and walked like a trie: a word starts where it parts from the
word before it, and everything up to there is reused.

In a merge-based vocabulary the best path is the one that merging would leave:
two pieces may follow each other if merging their joined text gives the same
two pieces again, and for each prefix only one last piece meets that.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.llm.shared import by_size
from visitlens.llm.tokens import distinct_words, ragged

MARK = "▁"


class Vocabulary:
    """The pieces of a sentencepiece model, with their merge order and bytes."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {self.text[i]: i for i in plain}
        self.score = {self.text[i]: model.get_score(i) for i in plain}
        self.byte = {int(self.text[i][3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.longest = max(map(len, self.ids))
        self.bytes = [piece.replace(MARK, " ").encode() if piece in self.ids else b"" for piece in self.text]
        for value, i in self.byte.items():
            self.bytes[i] = bytes([value])
        self.halves = lru_cache(None)(self._halves)
        self.stays_apart = lru_cache(1 << 18)(self._stays_apart)

    def _halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge completes ``piece``; None if merging never gets there.

        The best-scored neighbours merge first, the leftmost of equals.
        """
        parts, score = list(piece), self.score
        while len(parts) > 2:
            scores = [score.get(x + y, -np.inf) for x, y in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                return None
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _stays_apart(self, a: str, b: str) -> bool:
        """Whether merging the text of two pieces gives the same two pieces.

        Their latest merges are undone one by one. If the neighbours at the
        seam could have merged before the merge just undone, they would have.
        """
        score, limit = self.score, -np.inf
        while True:
            if score.get(a + b, -np.inf) > limit:
                return False
            if len(a) == len(b) == 1:
                return True
            left = score[a] if len(a) > 1 else np.inf
            right = score[b] if len(b) > 1 else np.inf
            undone = self.halves(a if left < right else b)
            if undone is None:
                return False
            if left < right:
                a, limit = undone[1], left
            else:
                # Of equal merges the one at the seam comes first, being further left.
                b, limit = undone[0], np.nextafter(right, -np.inf)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The ids of sorted ``words``; each word shares the path of its common prefix."""
        ids, longest, apart, halves = self.ids, self.longest, self.stays_apart, self.halves
        # For each prefix of the current word: its last piece, None before the first.
        last: list[str | None] = [None]
        before, results = "", []
        for word in words:
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                # Only one piece fits, and most are short.
                for start in range(end - 1, max(0, end - longest) - 1, -1):
                    piece = word[start:end]
                    if piece in ids or start == end - 1:
                        left = last[start]
                        if left is None and start:
                            continue
                        if apart(left, piece) if start else end == 1 or halves(piece):
                            last.append(piece)
                            break
                else:
                    last.append(None)
            path, end = [], len(word)
            while end:
                piece = last[end]
                path.append(piece)
                end -= len(piece)
            found: list[int] = []
            for piece in reversed(path):
                if piece in ids:
                    found.append(ids[piece])
                else:
                    found.extend(self.byte[value] for value in piece.encode("utf-8", "surrogatepass"))
            results.append(found)
            before = word
        return results

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and the number of ids of each text."""
        spaced = pc.replace_substring(texts, MARK, " ")
        # A run of spaces belongs to the word after it.
        loose = pc.match_substring_regex(spaced, "^ |  | $").to_numpy(zero_copy_only=False)
        n_words, codes, words = distinct_words(pc.if_else(pa.array(loose), "", spaced))
        empty = pc.equal(spaced, "").to_numpy(zero_copy_only=False) | loose
        order = sorted(range(len(words)), key=words.__getitem__)
        coded: list[list[int]] = [[]] * len(words)
        for i, found in zip(order, self.encode_words([MARK + words[i] for i in order])):
            coded[i] = found
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter((i for found in coded for i in found), np.int32, int(sizes.sum()))
        starts = np.cumsum(sizes) - sizes
        result = flat[ragged(starts[codes], sizes[codes])]
        counts = np.add.reduceat(sizes[codes], np.cumsum(n_words) - n_words)
        if empty.any():
            parts = np.split(result, np.cumsum(counts)[:-1])
            for i in np.flatnonzero(empty):
                text = spaced[i].as_py()
                units = self._units(text) if text else []
                found = dict(zip(sorted(set(units)), self.encode_words(sorted(set(units)))))
                parts[i] = np.array([x for unit in units for x in found[unit]], np.int32)
                counts[i] = len(parts[i])
            result = np.concatenate(parts)
        return result, counts

    @staticmethod
    def _units(text: str) -> list[str]:
        """Words with the marks before them; marks at the end stand alone."""
        units, run = [], MARK
        for i, word in enumerate(text.split(" ")):
            if i:
                run += MARK
            if word:
                units.append(run + word)
                run = ""
        return [*units, run] if run else units

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts in front."""
        data = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        return data[data[:1] == b" " :].decode("utf-8", "surrogatepass")


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, the ``token_ids`` of every whole text and whether they decode to it again.

    ``model`` is the path of a merge-based sentencepiece model. A null text
    counts as empty and has no ids. ``exact`` is false for texts that hold the
    word-start mark itself, which decodes to a space.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in (part for whole in batches for part in by_size(whole, most=1 << 24)):
            texts = pc.fill_null(batch.column(0), "")
            ids, counts = vocabulary.encode(texts)
            edges = np.concatenate([[0], np.cumsum(counts)])
            exact = [
                vocabulary.decode(ids[a:b]) == text.as_py() for text, a, b in zip(texts, edges, edges[1:])
            ]
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(counts, pa.int64()), lists, pa.array(exact, pa.bool_())],
                ["doc_id", "n_tokens", "token_ids", "exact"],
            )

    return docs.select(F.col("text"), F.col("doc_id")).mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, token_ids array<int>, exact boolean"
    )
