"""Token alignment against a walk over both token lists, on small texts made up here."""

import hashlib
from collections import Counter, defaultdict

from tokenizers import Tokenizer

from edgeweave.llm import alignment
from edgeweave.llm.byte_bpe import byte_letters
from edgeweave.llm.queries import PIECES, tokenizer_file

TEXTS = [
    "The owner's licence isn't unbelievable, is it?", "The owner's licence isn't unbelievable, is it?", None, "", " ", "\n\n  two  spaces ",
    "changed ▁ text", "<|endoftext|> <s> </s> <unk> <0x41>", "Ünï çødé 漢字 \U0001f600\x00", "x" * 3000, "one two three " * 400,
]


def walk(text, bpe, model):
    """Links and groups by stepping through both lists side by side."""
    letters = byte_letters()
    ids_a, ids_b = bpe.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    a = [(i, bytes(letters[c] for c in bpe.id_to_token(i))) for i in ids_a]
    b = [(i, bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()) for i in ids_b]
    if b"".join(t for _, t in b) != (" " + text).encode():
        return None
    links, groups, own, i, j, at_a, at_b = [], [], ([], []), 0, 0, 0, 0
    while i < len(a):
        links.append((a[i][0], b[j][0]))
        end_a, end_b = at_a + len(a[i][1]), at_b + len(b[j][1])
        if end_a <= end_b:
            own[0].append(str(a[i][0]))
            i, at_a = i + 1, end_a
        if end_b <= end_a:
            own[1].append(str(b[j][0]))
            j, at_b = j + 1, end_b
        if end_a == end_b:
            groups.append("|".join(",".join(side) for side in own))
            own = ([], [])
    return len(a), len(b), links, groups


def test_alignment_agrees_with_a_walk_over_both_lists(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 100)  # several blocks a task
    import sentencepiece

    bpe, model = Tokenizer.from_file(tokenizer_file()), sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    bpe.encode_special_tokens = True
    rows = [(i, t, "p", 1) for i, t in enumerate(TEXTS)] + [(1, TEXTS[1], "p", 1), (None, TEXTS[0], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string, block int").repartition(3)
    walked = [walk(t, bpe, model) if t else None for _, t, _, _ in rows]
    counts = Counter(link for w in walked if w for link in w[2])
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = Counter()
    for (doc_id, *_), w in zip(rows, walked):
        if w is None:
            expected[doc_id, 0, 0, 0, 0, 0, 0, "", ""] += 1
            continue
        n_a, n_b, links, groups = w
        text = ";".join(groups)
        best = sum(counts[link] == most[link[1]] for link in links)
        expected[doc_id, n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), hashlib.sha256(text.encode()).hexdigest(), text] += 1
    got = alignment.align(docs, tokenizer_file(), tokenizer_file(PIECES), groups=True)
    assert Counter(tuple(r[c] or "" if c == "groups" else r[c] for c in alignment.RESULT) for r in got.collect()) == expected
    assert walked[6] is None and walked[7] is not None


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(docs, tokenizer_file(), tokenizer_file(PIECES)).collect() == []
