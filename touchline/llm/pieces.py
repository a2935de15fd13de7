"""A SentencePiece vocabulary as plain data. The ``sentencepiece`` package is only used to load the model file."""

import os
from dataclasses import dataclass

import sentencepiece

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_PIECE_LENGTH = 255
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class PieceModel:
    """A lossless SentencePiece model, with its whitespace markers replaced by spaces.

    ``pieces`` maps each regular piece to its id and score, ``byte_ids`` holds the id of each byte, and ``surfaces``
    holds the decoded bytes of each id. If ``by_merges`` is true (BPE), a higher score means an earlier merge;
    otherwise (unigram), scores are log probabilities.
    """

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    surfaces: list[bytes]
    unknown_id: int
    by_merges: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        Raises ``ValueError`` for a model that normalises text, lacks byte fallback or has user-defined symbols.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces, byte_ids, surfaces = {}, {}, []
        for piece_id in range(model.vocab_size()):
            piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes([int(piece.strip("<>"), 16)]))
                byte_ids[surfaces[-1]] = piece_id
            elif (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_unused(piece_id)
            ):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                pieces[piece] = piece_id, model.get_score(piece_id)
        if len(byte_ids) < 256 or not _preserves_text(model):
            raise ValueError(
                f"{path} is not lossless: it needs byte fallback and no normalisation"
            )
        # User-defined symbols have a score of 0. The only other piece with that score is a BPE model's first merge.
        if (
            sum(score == 0 for _, score in pieces.values()) > 1
            or not set("".join(pieces)) <= pieces.keys()
        ):
            raise ValueError(f"{path} has user-defined symbols")
        if max(map(len, pieces)) > MAX_PIECE_LENGTH:
            raise ValueError(
                f"{path} has a piece of more than {MAX_PIECE_LENGTH} characters"
            )
        return cls(
            pieces,
            [byte_ids[byte] for byte in sorted(byte_ids)],
            surfaces,
            model.unk_id(),
            _is_bpe_model(model),
        )


def _preserves_text(model: sentencepiece.SentencePieceProcessor) -> bool:
    sample = "\N{FULLWIDTH LATIN CAPITAL LETTER A}  B\t"
    return model.normalize(sample).replace(SPACE_MARK, " ") == " " + sample


def _is_bpe_model(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Detect BPE by attempting n-best encoding, which only unigram models support."""
    try:
        return not model.nbest_encode_as_ids("a", 2)
    except RuntimeError:
        return True
