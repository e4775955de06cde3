"""Token ids by segment against the tokenizer libraries on whole texts."""

from __future__ import annotations

import io
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers, trainers

from adoptlens.llm import piece_text, token_files

PROSE = ["the end of the text, and the start of the next one", "a text ends here; the next text starts there"] * 20


def test_added_tokens_stay_whole():
    model = Tokenizer(models.BPE())
    model.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    model.train_from_iterator(PROSE, trainers.BpeTrainer(
        vocab_size=320, initial_alphabet=pre_tokenizers.ByteLevel.alphabet(), show_progress=False))
    model.add_special_tokens(["<|endoftext|>", AddedToken("<left>", lstrip=True), AddedToken("<right>", rstrip=True),
                              AddedToken("<one>", single_word=True)])
    # Made up to hold the tokenizer's control strings.
    texts = ["a <|endoftext|> b", "text<|endoftext|>text", "the  <|endoftext|>  end<|endoftext", "|>", "a \n <left> b", "a <right>  \n b",
             "a<one> <one>b <one> c", "<|endoftext|>", "", "no token; here"]
    ids, first = token_files.segment_encoder(model)(pa.array(texts))
    assert [x.tolist() for x in np.split(ids, first[1:-1])] == [model.encode(t, add_special_tokens=False).ids for t in texts]


def test_ids_decode_to_their_text(spark, scratch):
    written = io.BytesIO()
    sentencepiece.SentencePieceTrainer.train(
        sentence_iterator=iter(PROSE), model_writer=written, model_type="bpe", vocab_size=300, byte_fallback=True,
        normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2)
    path = f"{scratch}/pieces.model"
    with open(path, "wb") as file:
        file.write(written.getvalue())
    texts = ["the end", " two  spaces ", "", None, " ", "tab\tand\nline\r\n", "\u00e9\U0001f984\u4e2d", "\u2581"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text_crc32 for r in piece_text.code_pieces(docs, path).collect()}
    assert got == {i: zlib.crc32((t or "").replace("\u2581", " ").encode()) for i, t in enumerate(texts)}
