"""A common interface for public tokenizers. Each worker loads a vocabulary file once."""

import os
from functools import cached_property, lru_cache
from itertools import pairwise

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Number of characters on each side of a boundary to check for normalisation changes.
_CONTEXT = 8


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabulary files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


class PieceVocabulary:
    """Tokenizer backed by a SentencePiece ``.model`` file."""

    def __init__(self, path: str) -> None:
        self.processor = SentencePieceProcessor(model_file=path)
        self.size = self.processor.vocab_size()

    def ids(self, text: str) -> list[int]:
        return self.processor.encode(text)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each token, in code points."""
        return self.processor.encode_as_offset_mapping(text)["offsets"]

    def is_stable(self, text: str, position: int) -> bool:
        """Return whether the text on each side of ``position`` is tokenized independently.

        If no piece contains the two adjacent characters, no merge can cross the position, so a
        merge on one side cannot enable or prevent a merge on the other.
        """
        context = text[max(position - _CONTEXT, 0) : position + _CONTEXT]
        pair = tuple(text[position - 1 : position + 1].replace(" ", "▁"))
        return pair not in self._inner_pairs and self.processor.normalize(
            context
        ).endswith(context.replace(" ", "▁"))

    @cached_property
    def _inner_pairs(self) -> set[tuple[str, str]]:
        model = self.processor
        piece_ids = (
            i for i in range(self.size) if not (model.is_byte(i) or model.is_control(i))
        )
        return {pair for i in piece_ids for pair in pairwise(model.id_to_piece(i))}


class JsonVocabulary:
    """Tokenizer backed by a Hugging Face tokenizers ``.json`` file."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end offsets of each token, in code points."""
        return self.tokenizer.encode(text, add_special_tokens=False).offsets

    def is_stable(self, text: str, position: int) -> bool:
        """Return whether the text on each side of ``position`` is tokenized independently.

        This holds just before a single space where the pre-tokenizer splits, because the model
        then encodes each part separately.
        """
        context = text[position - 1 : position + 2]
        pre_tokenizer = self.tokenizer.pre_tokenizer
        if (
            pre_tokenizer is None
            or len(context) < 3
            or context[1] != " "
            or not context[::2].isalnum()
        ):
            return False
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        in_added_token = any(context in token.content for token in added_tokens)
        return not in_added_token and len(pre_tokenizer.pre_tokenize_str(context)) > 1


Vocabulary = PieceVocabulary | JsonVocabulary


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer that adds no special tokens. ``path`` must exist on every node."""
    if path.endswith(".model"):
        return PieceVocabulary(path)
    if path.endswith(".json"):
        return JsonVocabulary(path)
    raise ValueError(f"a vocabulary is a .model or a .json file, not {path}")
