"""Token ids of texts that hold the tokenizer's added tokens. All texts are made up for the tests."""

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hubscope.llm.textarrays import text_slices
from hubscope.llm.tokenize import PieceEncoder, default_tokenizer

TEXTS = ["one text <|endoftext|> next", "<|endoftext|>", "<|endoftext|><|endoftext|><|startoftext|>", "it's<|endoftext|>'s It'", "x<|endoftext|>Y",
         "漢<|startoftext|>字 e<|endoftext|>\u0301", "<|ENDOFTEXT|> <|endoftext|", ">", "<|endof", "text|> <<|endoftext|>>", "", "plain", None, "1<|endoftext|>2"]


def test_added_tokens_are_those_of_the_library():
    library = Tokenizer.from_file(default_tokenizer())
    assert len(library.encode(TEXTS[0], add_special_tokens=False).ids) == 4
    for texts in (TEXTS, TEXTS[::-1], ["", None]):
        piece, = text_slices(pa.array(texts, pa.string()))
        ids, borders = PieceEncoder(default_tokenizer()).encode(piece, 2)
        got = [x.tolist() for x in np.split(ids, borders[1:-1])]
        assert got == [library.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
