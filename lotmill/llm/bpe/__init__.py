"""Byte-level BPE encoding and decoding with a given vocabulary."""

from lotmill.llm.bpe.codec import Codec

__all__ = ["Codec"]
