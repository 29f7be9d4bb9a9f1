"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

import os
import re
import struct
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lintel.errors import MissingInputError
from lintel.llm.texts import ddl_to_arrow_schema, select_document_texts, slice_batches
from lintel.support.parallel import repartition_if_small

ID_BYTES = 4

# Per-task word cache limits: the maximum number of entries, and the maximum length of a cached word in bytes.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 800_000, 64

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLAIN_WORD_PATTERN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!#$%&*,.:;?]*)")
_PROBE_TEXT = "The  café's GRÖSSTE Straße,\tmañana!!\n\nit costs 1024.50 (or so)... Élan vital; the end ".encode()


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the `TOKENIZER_DIR` env variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if directory is None:
        raise MissingInputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordTokenCache(dict):
    """Cache of packed token ids by word. An uncached tokenizer spends most of its time re-encoding repeated words."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize
        pre_tokenize = (
            tokenizer.pre_tokenizer.pre_tokenize_str
            if tokenizer.pre_tokenizer
            else lambda text: [(text, None)]
        )
        self.symbols = {
            code: "".join(part for part, _ in pre_tokenize(chr(code)))
            for code in range(ord("A"), 256)
        }

    def whole(self, text: bytes) -> bytes:
        """Encode a text with a single tokenizer call, bypassing the cache."""
        return _pack_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def word_by_word(self, text: bytes) -> bytes:
        """Encode a text by concatenating the cached token ids of its words."""
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        match = _PLAIN_WORD_PATTERN.fullmatch(word.decode())
        if match is None:
            ids = self.whole(word)
        elif (letters := match[1].lower()) != match[0]:
            ids = self[letters.encode()] + self[match[2].encode()]
            # Once the cache is warm, new capitalized or punctuated variants are rare and cheap to rebuild, so skip them.
            if len(self) > REMEMBERED_WORDS // 8:
                return ids
        else:
            ids = _pack_ids(
                [token.id for token in self.merge(letters.translate(self.symbols))]
            )
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids


def build_text_encoder(tokenizer_json: str) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed token ids, from a JSON tokenizer definition.

    A tokenizer that ignores case and drops whitespace produces the same ids word by word, so it uses the word cache.
    """
    cache = _WordTokenCache(Tokenizer.from_str(tokenizer_json))
    has_added_words = any(
        token.content.isalpha()
        for token in cache.tokenizer.get_added_tokens_decoder().values()
    )
    is_cacheable = not has_added_words and cache.word_by_word(
        _PROBE_TEXT
    ) == cache.whole(_PROBE_TEXT)
    return cache.word_by_word if is_cacheable else cache.whole


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split into pieces of `capacity` ids if the result is longer.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and `ids` (packed
    little-endian uint32). Other columns are ignored. A null or empty text yields only `end_id`. Rows are processed
    independently, even if their ids are null or duplicated. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    schema = ddl_to_arrow_schema(_PIECES_SCHEMA)
    packed_end_id = _pack_ids([end_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in slice_batches(batches):
            encode, pieces = encode or build_text_encoder(tokenizer_broadcast.value), []
            for doc_id, text in zip(
                batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()
            ):
                ids = encode(text or b"") + packed_end_id
                for piece_index, start in enumerate(range(0, len(ids), piece_bytes)):
                    piece_ids = ids[start : start + piece_bytes]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            piece_index * capacity,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                        )
                    )
            yield pa.record_batch(
                [list(column) for column in zip(*pieces)], schema=schema
            )

    return repartition_if_small(select_document_texts(docs), "doc_id").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )
