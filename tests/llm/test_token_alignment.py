import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from saletide.llm import token_alignment

# Texts made up for the test: copies, tokenizer control strings, characters that one side normalises, a very long word.
TEXTS = [None, "", " ", "the cat sat", "the cat sat", "Straße <|endoftext|> <s> ok", "ﬁne ½ Ⅷ", "日本語 text\n\nnew  line\t", "ü" * 30_000, "a", "😀 hi 😀"]


def expected(rows):
    """The same measures from the libraries' own results, token by token."""
    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    characters = token_alignment._byte_of_character()
    found, counts = [], Counter()
    for doc_id, text in rows:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        a_bytes = [bytes(characters[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if other.IsByte(i) else p.replace("▁", " ").encode() for i in b for p in [other.IdToPiece(i)]]
        if b"".join(a_bytes) != b"".join(b_bytes) or text and b"".join(a_bytes) != (" " + text).encode():
            a = b = []
        groups, links = [], []
        i = j = at_a = at_b = 0
        while i < len(a):
            left, right = [], []
            while not left or at_a != at_b:
                if not left or at_a < at_b:
                    left.append(a[i])
                    at_a += len(a_bytes[i])
                    i += 1
                else:
                    right.append(b[j])
                    at_b += len(b_bytes[j])
                    j += 1
            groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            links.append((left[-1], right[-1]))
        counts.update(links)
        found.append((doc_id, len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return sorted((d, a, b, len(links), len(links), sum(counts[p] == highest[p[1]] for p in links), sum(counts[p] for p in links), digest)
                  for d, a, b, links, digest in found)


@pytest.mark.parametrize("hot", [2, 1_000])
def test_handmade_texts_align_as_token_by_token(spark, monkeypatch, hot):
    monkeypatch.setattr(token_alignment, "MOST_HOT_TEXTS", hot)
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "the cat sat")] * 12
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    measures, pairs = token_alignment.align_tokens(docs)
    assert sorted(map(tuple, measures.collect())) == expected(rows)
    assert pairs.where("best").count() > 0
    assert token_alignment.align_tokens(docs.limit(0))[0].collect() == []


def test_all_documents_align_as_token_by_token(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        rows = [tuple(r) for r in spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "text").collect()]
        assert sorted(map(tuple, token_alignment.document_alignment(spark, root).collect())) == expected(rows)
