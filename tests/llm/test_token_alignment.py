"""Token alignment against encoding each whole text at once, on made-up texts with odd ones among them."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starforge.llm.token_alignment import BYTE_FILE, PIECE_FILE, align_tokens, score_alignments


@pytest.fixture(scope="module")
def models():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE)


def _texts():
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("aeiourstnlé") for _ in range(pick.randint(1, 9)))
    texts = [" ".join(word() for _ in range(pick.choice([2, 20, 80]))) for _ in range(25)]
    texts += [None, "", " ", "  two  spaces ", "a\n b \tc\r\n\n d", "don't 12 345 (x)  y", "x" * 3000, "héé 🙂🙂 漢字かな 中", "gone ▁ spelled",
              "<s> </s> <|endoftext|> <0x41>", "a b   c", "\u0000 nul", "é ‍🏽", "tail ", texts[1], texts[1]]
    for _ in range(40):
        texts.append("".join(pick.choice(" \n\tab'é漢🙂1.▁ \u0085\u001c" if pick.random() < .1 else " \nab'é漢🙂1.") for _ in range(30)))
    return texts


def _plain(text, byte_model, piece_model):
    """Groups of (A ids, B ids) from the bytes that each token stands for."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    a = [(i, bytes(letters[c] for c in byte_model.id_to_token(i))) for i in byte_model.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if piece_model.is_byte(i) else p.replace("▁", " ").encode())
         for i in piece_model.encode(text) for p in [piece_model.id_to_piece(i)]]
    if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return []
    groups, left, right = [], [], []
    ends = [set(), set()]
    for side, tokens in enumerate((a, b)):
        at = 0
        for _, data in tokens:
            at += len(data)
            ends[side].add(at)
    cuts = sorted(ends[0] & ends[1])
    for cut in cuts:
        group = []
        for tokens, done in ((a, left), (b, right)):
            at, ids = sum(len(tokens[i][1]) for i in range(len(done))), []
            while at < cut:
                at += len(tokens[len(done)][1])
                ids.append(tokens[len(done)][0])
                done.append(0)
            group.append(ids)
        groups.append(group)
    return groups


@pytest.mark.parametrize("sent_pairs", [0, 50, 1 << 20])
def test_alignment_equals_whole_text_encoding(spark, models, sent_pairs):
    texts = _texts()
    byte_model, piece_model = Tokenizer.from_file(models[0]), SentencePieceProcessor(model_file=models[1])
    byte_model.encode_special_tokens = True
    want, holding = {}, Counter()
    for i, text in enumerate(texts):
        groups = _plain(text or "", byte_model, piece_model)
        links = Counter((a, b) for left, right in groups for a in left for b in right)
        holding.update(links.keys())
        want[i] = groups, links
    highest = defaultdict(int)
    for (a, _), n in holding.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)], "doc_id long, text string, pairs string")
    got = score_alignments(spark, docs, *models, sent_pairs=sent_pairs).collect()
    assert len(got) == len(texts)
    for r in got:
        groups, links = want[r.doc_id]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert tuple(r)[1:] == (
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
            sum(n for pair, n in links.items() if holding[pair] == highest[pair[0]]), sum(n * holding[pair] for pair, n in links.items()),
            hashlib.sha256(written.encode()).hexdigest() if groups else ""), texts[r.doc_id]


def test_no_texts(spark, models):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(docs, *models).isEmpty()
    assert score_alignments(spark, docs, *models).isEmpty()
