import os
import random
from collections import defaultdict

import numpy as np

from tradefloor.llm.packing import SequencePacker, pack_documents


def test_packer_places_every_token_once_with_little_padding():
    rng = random.Random(3)
    docs = {i: np.arange(rng.choice([1, 5, 63, 64, 65, 200, rng.randrange(1, 150)]), dtype="<u4") for i in range(500)}
    packer = SequencePacker(64)
    pieces = [p for doc, ids in docs.items() for p in packer.add(doc, ids)] + list(packer.finish())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for doc, start, ids, total, sequence, offset in pieces:
        assert total == len(docs[doc])
        by_doc[doc].append((start, ids))
        by_sequence[sequence].append((offset, len(ids)))
    for doc, found in by_doc.items():
        found.sort(key=lambda x: x[0])
        assert np.array_equal(np.concatenate([ids for _, ids in found]), docs[doc])
        assert [s for s, _ in found] == list(np.cumsum([0] + [len(ids) for _, ids in found[:-1]]))
    for found in by_sequence.values():
        end = 0
        for offset, length in sorted(found):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0
    assert len(by_doc) == len(docs)


def test_sum_of_squares_rule_prefers_emptying_a_crowded_level():
    packer = SequencePacker(10)
    for doc in range(3):
        packer.open[4].append([(doc, 0, np.zeros(4, "<u4"), 4)])
    packer.open[7].append([(3, 0, np.zeros(7, "<u4"), 7)])
    packer.counts[[4, 7]] = 3, 1
    assert packer._level_for(2) == 4


def test_ids_equal_the_tokenizer_on_odd_rows(documents, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = {1: None, 2: "", 3: "It's  two  spaces\n\n\tand naïve 東京 \U0001f600 1234", 4: "a b c " * 3000, 5: "tail  ", 6: "same", 7: "same"}
    with open(path, "rb") as file:
        rows = pack_documents(documents([*texts.items(), (None, "no id")]), file.read()).collect()
    reference = Tokenizer.from_file(path)
    for doc, text in texts.items():
        got = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start))
        assert np.frombuffer(got, "<u4").tolist() == reference.encode(text or "", add_special_tokens=False).ids + [1]
    assert any(r.doc_id is None for r in rows)


def test_empty_table_gives_no_rows(documents, tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), "rb") as file:
        assert pack_documents(documents([]), file.read()).collect() == []
