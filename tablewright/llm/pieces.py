"""The vocabulary of a SentencePiece model, and texts cut where none of its pieces reaches across."""

from __future__ import annotations

import os
import re
from functools import cache

import sentencepiece

SPACE = "▁"
#: A line break, or spaces with the word that follows, or spaces alone. Pieces hold spaces only at their start.
UNIT = re.compile(r" *[^ \n]+| +|\n")
NAME = "piece_bpe_32k.model"


class Vocabulary:
    """Ids and scores of pieces, and the ids of single bytes for what has no piece."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        self.texts, self.ids, self.bytes = [b""] * model.get_piece_size(), {}, [0] * 256
        self.scores = [model.get_score(i) for i in range(model.get_piece_size())]
        order = {score: i for i, score in enumerate(sorted(set(self.scores), reverse=True))}
        self.ranks = {}  # of pieces by score, the best first
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts[i] = bytes([int(piece[1:-1], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                self.ids[piece.replace(SPACE, " ")] = i
                self.ranks[piece.replace(SPACE, " ")] = order[self.scores[i]]
                self.texts[i] = piece.replace(SPACE, " ").encode()

    def decode(self, ids: list[int]) -> str:
        """The text that the ids were made from, without the space that encoding puts before it."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode()


@cache
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


@cache
def remembered(*purpose: object) -> dict:
    """What a worker has found out about words; it lasts from task to task."""
    return {}


def default_path() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], NAME)
