"""Token alignment against a plain version that looks at every byte."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from talentscan.llm import queries
from talentscan.llm.alignment import aligned

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder of vocabulary files")

#: Made up for the test: odd white space, strings of special tokens, bytes without a piece, and a mark that pieces lose.
TEXTS = [
    "The quick brown fox jumps over the lazy dog. " * 3, "The quick brown fox jumps over the lazy dog. " * 3, None, "", " ", "a", "  two  spaces\n\n\tand tabs ",
    "naïve café 東京 😀 \u0001", "<|endoftext|> <s> </s> <0x41> <unk>", "lost ▁ mark", "don't 12345 won't", "x" * 5000, "word " * 3000,
]


def _plain(texts):
    byte_level = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    rows, support = [], Counter()
    for text in texts:
        if not text:
            rows.append(([], [], [], ""))
            continue
        whole = (" " + text).encode()
        encoded = byte_level.encode(" " + text, add_special_tokens=False)
        a = []  # (id, start, end) in bytes
        for i in encoded.ids:
            token = byte_level.id_to_token(i)
            size = len(token)  # one character for each byte
            start = a[-1][2] if a else 0
            a.append((i, start, start + size))
        b, spelled = [], b""
        for i in pieces.encode(text):
            piece = pieces.id_to_piece(i)
            token = bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()
            b.append((i, len(spelled), len(spelled) + len(token)))
            spelled += token
        if spelled != whole or ByteLevel().decode([byte_level.id_to_token(i) for i in encoded.ids]) != " " + text:
            rows.append(([], [], [], ""))
            continue
        at_byte_a = [i for i, (_, start, end) in enumerate(a) for _ in range(start, end)]
        at_byte_b = [i for i, (_, start, end) in enumerate(b) for _ in range(start, end)]
        links = [(a[i][0], b[j][0]) for i, j in sorted(set(zip(at_byte_a, at_byte_b)))]
        support.update(links)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [
            "|".join(",".join(str(i) for i, start, _ in side if low <= start < high) for side in (a, b))
            for low, high in zip([0, *cuts], cuts)
        ]
        rows.append((a, b, links, ";".join(groups)))
    best = {}
    for (_, b), n in support.items():
        best[b] = max(best.get(b, 0), n)
    return [
        (i, len(a), len(b), len(groups.split(";")) if groups else 0, len(links), sum(support[x] == best[x[1]] for x in links),
         sum(support[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for i, (a, b, links, groups) in enumerate(rows)
    ]


@pytest.mark.parametrize("texts", [TEXTS, [None, ""], []])
def test_alignment_matches_a_plain_version(spark, tmp_path, texts):
    documents = spark.createDataFrame([(i, t, "mine", "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string, row_ string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    got = [tuple(r) for r in queries.token_alignment(spark, str(tmp_path)).orderBy("doc_id").collect()]
    assert got == _plain(texts)


def test_groups_hold_the_same_text_on_both_sides(spark):
    rows = spark.createDataFrame([(1, "mismatched tokenizers"), (1, "mismatched tokenizers")], "doc_id long, text string")
    found = aligned(rows, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model", ["doc_id"]).collect()
    assert len(found) == 2 and found[0] == found[1]
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    byte_level = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    for group in found[0].groups.split(";"):
        a, b = ([int(i) for i in side.split(",")] for side in group.split("|"))
        assert byte_level.decode(a) == "".join(pieces.id_to_piece(i) for i in b).replace("▁", " ")
