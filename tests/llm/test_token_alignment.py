"""Token alignment against a walk over both token lists, on texts made up for the tests."""

import hashlib
import os
from collections import Counter

import pytest

from factloom.llm.token_alignment import align_tokens, alignment_profile

TEXTS = ["", None, " ", "a", "The quick brown fox jumps over the lazy dog.", "The quick brown fox", "▁ is a mark of its own",
         "<s> </s><|endoftext|> <unk>", "\0\x01 é日本語 🎉\n\n  x", "x" * 5000, "straße naïve Ελληνικά",
         "ab 12,5 % " * 3000, "The quick brown fox"]


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def walked(text, first, second):
    """Groups of token ids, by adding tokens to the shorter side until both are equally long."""
    if not text:
        return []
    data = f" {text}".encode()
    # The first vocabulary's printed tokens have one character for each byte.
    a = [(i, len(first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids]
    pieces = [(i, second.id_to_piece(i)) for i in second.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]
    if b"".join(p for _, p in b) != data:
        return []
    groups, a_at, b_at = [([], [])], 0, 0
    a, b = a[::-1], [(i, len(p)) for i, p in b[::-1]]
    while a or b:
        if a_at == b_at and groups[-1][0]:
            groups.append(([], []))
        if b_at < a_at or not a:
            i, size = b.pop()
            groups[-1][1].append(i)
            b_at += size
        else:
            i, size = a.pop()
            groups[-1][0].append(i)
            a_at += size
    return groups


def as_text(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(TEXTS)],
                                 "doc_id bigint, text string, size string, groups string")


def test_groups_equal_those_of_a_walk(docs, tokenizers):
    found = {r.doc_id: r for r in align_tokens(docs).collect()}
    for i, text in enumerate(TEXTS):
        groups = walked(text, *tokenizers)
        assert found[i].groups == as_text(groups), text
        assert list(zip(found[i].a_linked, found[i].b_linked)) == [(a[-1], b[-1]) for a, b in groups]


def test_profile_counts_links_over_all_texts(docs, tokenizers):
    groups = [walked(text, *tokenizers) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for found in groups for a, b in found)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    expected = {i: (
        sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
        sum(counts[a[-1], b[-1]] == most[b[-1]] for a, b in found), sum(counts[a[-1], b[-1]] for a, b in found),
        hashlib.sha256(as_text(found).encode()).hexdigest() if found else "") for i, found in enumerate(groups)}
    assert {r.doc_id: tuple(r)[1:] for r in alignment_profile(docs).collect()} == expected


def test_an_empty_table_gives_no_rows(docs):
    assert alignment_profile(docs.limit(0)).count() == 0
