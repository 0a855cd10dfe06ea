"""The tokenizer's memory holds pieces of words, however many words they form."""

import numpy as np
import pyarrow as pa

from docfold.llm.queries import tokenizer_file
from docfold.llm.token_files import WordIds


def test_words_of_known_pieces_take_no_memory():
    words = WordIds(tokenizer_file("word_bpe_49k.json").decode())
    # Made up for the test: numbers, accents, other white space, joined and final letters.
    texts = [f"No.{k} costs {k}-{k + 1}, (it's)" for k in range(3000)]
    texts += ["\tÉté\u00a0ΟΔΟΣ\r\n e\u0301t\u00e9!\x00", None, "", "\n \n", "\t", "a\tb c\td"]
    ids, lengths = words.encode(pa.array(texts))
    assert len(words.known) < 50  # over 6,000 distinct words
    plain = [words.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert lengths.tolist() == list(map(len, plain))
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == plain
