"""Reading a SentencePiece model file and rebuilding it as a tokenizer of the ``tokenizers`` library."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Model type and piece type enum values from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """What a SentencePiece model says about encoding and decoding."""

    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    dummy_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, model_bytes: bytes) -> Self:
        """Parse a ``.model`` file. Raises ValueError for the rare configurations ``tokenizers`` cannot reproduce."""
        fields = list(_fields(model_bytes))
        entries = (
            dict(_fields(value)) for field_number, value in fields if field_number == 1
        )
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        model = cls(
            pieces=[
                Piece(
                    entry[1].decode(),
                    struct.unpack("<f", entry.get(2, bytes(4)))[0],
                    entry.get(3, NORMAL),
                )
                for entry in entries
            ],
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            dummy_prefix=bool(normalizer.get(3, True)),
            trims_spaces=bool(normalizer.get(4, True)),
        )
        unsupported_conditions = {
            "has no unknown piece": not model.ids_of(UNKNOWN),
            "is neither unigram nor BPE": model.algorithm not in (UNIGRAM, BPE),
            "marks the ends of words": trainer.get(24, False),
            "does not mark spaces": not normalizer.get(5, True),
            "has a denormaliser": denormalizer.get(2),
            "merges through unused pieces": model.algorithm == BPE
            and model.ids_of(UNUSED),
        }
        if reasons := [
            reason for reason, applies in unsupported_conditions.items() if applies
        ]:
            raise ValueError(
                f"This SentencePiece model is not supported: it {' and '.join(reasons)}"
            )
        return model

    def ids_of(self, *kinds: int) -> list[int]:
        """Return the token ids of all pieces of the given kinds."""
        return [
            token_id
            for token_id, piece in enumerate(self.pieces)
            if piece.kind in kinds
        ]

    def encodes_words_apart(self) -> bool:
        """Return whether words are tokenized independently of context, with their bytes preserved exactly."""
        preserves_bytes = (
            self.byte_fallback
            and self.dummy_prefix
            and not (self.character_map or self.trims_spaces)
        )
        spans_words = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        return self.algorithm == BPE and preserves_bytes and not spans_words

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that matches SentencePiece's ids. Control tokens in the input are treated as plain text."""
        # Normalisation replaces every space, so a token prefixed with one can never match the input.
        reserved_ids = set(self.ids_of(UNKNOWN, CONTROL, UNUSED))
        tokens = [
            f" {piece.text}" if token_id in reserved_ids else piece.text
            for token_id, piece in enumerate(self.pieces)
        ]
        tokenizer = Tokenizer(
            self._merging(tokens) if self.algorithm == BPE else self._unigram(tokens)
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normalizers()))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(list(self._splits()))
        tokenizer.decoder = decoders.Sequence(list(self._decoders(tokens)))
        return tokenizer

    def _unigram(self, tokens: list[str]) -> models.Model:
        normal_scores = [piece.score for piece in self.pieces if piece.kind == NORMAL]
        min_score = min(normal_scores, default=0.0)

        def score_piece(piece: Piece) -> float:
            if piece.kind == USER_DEFINED:
                return 0.1 * (len(piece.text) - 1)
            return piece.score if piece.kind == NORMAL else min_score

        return models.Unigram(
            list(zip(tokens, map(score_piece, self.pieces))),
            self.ids_of(UNKNOWN)[0],
            self.byte_fallback,
        )

    def _merging(self, tokens: list[str]) -> models.Model:
        """Build the BPE model, ranking merges by descending score.

        Ties go to the longer left part, which mirrors SentencePiece's leftmost-first merge order.
        """
        normal_scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        ranked_merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in normal_scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in normal_scores
            and text[split_index:] in normal_scores
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [merge[2:] for merge in ranked_merges],
            unk_token=tokens[self.ids_of(UNKNOWN)[0]],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self.ids_of(USER_DEFINED)),
        )

    def _splits(self) -> Iterator[pre_tokenizers.PreTokenizer]:
        user_defined_tokens = sorted(
            (self.pieces[token_id].text for token_id in self.ids_of(USER_DEFINED)),
            key=len,
            reverse=True,
        )
        if self.algorithm == BPE and user_defined_tokens:
            yield pre_tokenizers.Split(
                Regex("|".join(map(re.escape, user_defined_tokens))), "isolated"
            )
        if self.byte_fallback and (self.algorithm == UNIGRAM or user_defined_tokens):
            # The library requires byte pieces to keep their names, so split literal <0xNN> text to prevent a match.
            yield pre_tokenizers.Split(
                Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
            )

    def _normalizers(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.trims_spaces:
            yield normalizers.Replace(Regex(" {2,}"), " ")
            yield normalizers.Replace(Regex(rf"\A |[ {SPACE_MARKER}]+\z"), "")
        if self.dummy_prefix:
            yield normalizers.Prepend(SPACE_MARKER)
        yield normalizers.Replace(" ", SPACE_MARKER)

    def _decoders(self, tokens: list[str]) -> Iterator[decoders.Decoder]:
        yield decoders.Replace(tokens[self.ids_of(UNKNOWN)[0]], self.unknown_surface)
        yield decoders.ByteFallback()
        yield decoders.Fuse()
        if self.dummy_prefix or self.trims_spaces:
            yield decoders.Strip(SPACE_MARKER, 1, 0)
        yield decoders.Replace(SPACE_MARKER, " ")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("This is not a whole SentencePiece model")
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for byte_index, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * byte_index
        if byte < 0x80:
            return value, offset + byte_index + 1
    raise ValueError("This is not a whole SentencePiece model")
