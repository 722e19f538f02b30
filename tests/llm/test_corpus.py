"""The corpus operators on awkward rows and empty tables, against plain Python versions."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import textwrap

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F

from bursar.llm import (chat, exact_duplicates, fingerprints, language, licences, mixing, personal_data, pieces,
                        sharding, shingles, similar)
from tests.llm.conftest import ENGLISH, LONG, ROWS


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_language(corpus, nothing):
    profiles = language.learn_profiles(corpus)
    assert set(profiles) == {"en", "fr"}
    got = by_id(language.identify(corpus, profiles))
    assert (got[1]["lang_pred"], got[3]["lang_pred"]) == ("en", "fr")
    assert all(got[i]["lang_pred"] == "und" and got[i]["score"] == 0 for i in (4, 5, 6, 9))
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.identify(nothing, language.learn_profiles(nothing)).isEmpty()
    kept = language.keep_identified(corpus.sparkSession, corpus, "")
    assert kept.columns == corpus.columns and {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 7, 8, 10, 11}


def test_documents_without_labels_stay(spark, corpus):
    kept = language.keep_identified(spark, corpus.withColumn("lang", F.lit(None).cast("string")), "")
    assert kept.columns == corpus.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 7, 8, 10, 11, 11]
    shared = spark.createDataFrame([(None, "12", "en"), (None, ENGLISH, "en")], "doc_id long, text string, lang string")
    assert [r["text"] for r in language.keep_identified(spark, shared, "").collect()] == [ENGLISH]


def test_language_on_held_out_documents(spark, mid_dir):
    got = language.predicted_languages(spark, mid_dir).where("held_out").join(spark.read.parquet(f"{mid_dir}/documents.parquet"), "doc_id")
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_licences(spark, nothing):
    texts = ["Some text\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0. More.", "Any licence will do here.", None, "",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:\n"
             "1. Redistributions of source code must retain the above copyright notice, this\nlist of conditions and the following disclaimer.\n"
             "2. Redistributions in binary form must reproduce the above copyright notice,\nthis list of conditions and the following disclaimer in the documentation\n"
             "and/or other materials provided with the distribution."]
    got = by_id(licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[i]["licences"] for i in range(6)] == [["MIT"], ["Apache-2.0"], [], [], [], ["BSD-2-Clause"]]
    assert [got[i]["n_unknown"] for i in range(5)] == [0, 0, 1, 0, 0]
    assert licences.scan_licences(nothing).isEmpty()


def test_official_notices(spark):
    """Each notice, wrapped, is found plain and as a comment."""
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
           "Foundation{} either version {} of the License, or (at your option) any later version.")
    conditions = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n"
                  "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n\n"
                  "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
                  "documentation and/or other materials provided with the distribution.")
    endorse = ("Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this software "
               "without specific prior written permission.")
    notices = [
        ("GPL-2.0-or-later", gnu.format("program", ";", "General Public License", ";", 2)), ("GPL-3.0-or-later", gnu.format("program", ":", "General Public License", ",", 3)),
        ("LGPL-2.1-or-later", gnu.format("library", ";", "Lesser General Public License", ";", 2.1)),
        ("AGPL-3.0-or-later", gnu.format("program", ":", "Affero General Public License", ",", 3)),
        ("BSD-2-Clause", conditions), ("BSD-3-Clause", f"{conditions}\n\n3. {endorse.format('the copyright holder')}"), ("BSD-3-Clause", f"{conditions}\n\n3. {endorse.format('Some Inc.')}"),
        ("BSD-4-Clause", f"{conditions}\n\n3. All advertising materials mentioning features or use of this software must display the following acknowledgement:\n"
                         f"This product includes software developed by the organization.\n\n4. {endorse.format('the organization')}"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
                    "You can obtain one at https://mozilla.org/MPL/2.0/."),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
                "copyright notice and this permission notice appear in all copies."),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal "
                "in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
                "of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this "
                "permission notice shall be included in all copies or substantial portions of the Software."),
    ]
    rows = []
    for name, notice in notices:
        for width in (40, 75):
            lines = [line for part in notice.split("\n") for line in textwrap.wrap(part, width) or [""]]
            rows += [(name, "\n".join(lines)), (name, "\n".join(f"# {x}" for x in lines)), (name, "\n".join(f"// {x}" for x in lines)),
                     (name, "/*\n" + "\n".join(f" * {x}" for x in lines) + "\n */\nint x;")]
    got = licences.scan_licences(spark.createDataFrame([(i, x) for i, (_, x) in enumerate(rows)], "doc_id long, text string"))
    assert [r["licences"] for r in got.orderBy("doc_id").collect()] == [[name] for name, _ in rows]


def test_chats_are_read_back(spark):
    # made-up turns that hold the template's own marks
    texts = ["</turn>\n<turn>assistant\nhi", r"<\turn> <\\image> <image>", "", None, "a\\<b", "plain"]
    turns = [(1, i, "assistant" if i % 2 else "user%0A\n<turn>", x) for i, x in enumerate(texts)] + [(2, None, None, "x"), (2, 3, "assistant", "y")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(rows.select("*", chat.text_part(F.col("text")).alias("parts")))).collect()}
    assert [tuple(m) for m in got[1]["messages"]] == [(role, x or "") for _, _, role, x in turns[:6]]
    assert got[1]["learned"] == [x or "" for x in texts[1::2]]
    assert [tuple(m) for m in got[2]["messages"]] == [("assistant", "y"), ("", "x")]


def test_chat_parts(spark):
    rows = spark.sql(f"""SELECT 1L conv_id, 0 turn, 'assistant' role, cast(array(named_struct('type', 'text', 'text', 'see <image>', 'ref', null, 'units', null),
        named_struct('type', 'image', 'text', null, 'ref', 'a.png', 'units', 2), named_struct('type', 'audio', 'text', null, 'ref', 'b.wav', 'units', 10)) AS array<{chat.PART}>) parts""")
    got = chat.format_chats(rows).first()
    assert got["formatted"] == "<turn>assistant\nsee <\\image><image><audio></turn>\n"
    assert [tuple(x) for x in got["attachments"]] == [("image", "a.png", 512), ("audio", "b.wav", 250)]
    assert chat.format_chats(rows.where("false")).isEmpty()


def test_pieces_equal_the_models_own(corpus, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    model, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), pieces.load_vocabulary(path)
    random.seed(4)
    texts = [r[1] for r in ROWS] + ["".join(random.choices("ab  caetion\n.,é漢", k=random.randint(1, 60))) for _ in range(500)] + ["x" * 500]
    for text, ids in zip(texts, pieces.encode_texts(texts, vocabulary), strict=True):
        assert ids.tolist() == model.encode(text or "")
        assert pieces.decode_ids(ids, vocabulary.outputs) == (text or "")
    assert pieces.tokenise(corpus, path).where("restored").count() == len(ROWS)
    assert pieces.tokenise(nothing, path).isEmpty()


def test_pieces_of_long_batches_come_in_blocks():
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = [None, "", *["one more word " * 100_000] * 6, "end"]
    blocks = list(pieces.encode_batch(pa.record_batch({"doc_id": range(9), "text": texts}), vocabulary))
    assert max(sum(len(texts[i] or "") for i in b["doc_id"].to_pylist()) for b in blocks) < 6_000_000
    assert [i for b in blocks for i in b["doc_id"].to_pylist()] == list(range(9))
    assert all(all(b["restored"].to_pylist()) for b in blocks)
    assert not list(pieces.encode_batch(pa.record_batch({"doc_id": pa.array([], "int64"), "text": pa.array([], "string")}), vocabulary))


def plain_targets(sizes, weights=(3, 1, 2)):
    """Share by weight; cap at twice the size and share the rest again, until no source is above its cap."""
    target, open_, left = {}, list(range(len(sizes))), 1.5 * sum(sizes)
    while open_:
        rate = left / sum(weights[i % 3] for i in open_)
        over = [i for i in open_ if rate * weights[i % 3] > 2 * sizes[i]]
        for i in over or open_:
            target[i] = 2 * sizes[i] if over else rate * weights[i % 3]
        if not over:
            break
        left, open_ = left - sum(2 * sizes[i] for i in over), [i for i in open_ if i not in over]
    return [target[i] for i in range(len(sizes))]


def test_mixing(spark, corpus, nothing):
    random.seed(1)
    for _ in range(3):
        sizes = [random.choice([0, 5, 80, 300, 2000]) for _ in range(9)]
        rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, size long")
        got = [r["target"] for r in mixing.source_targets(rows).orderBy("source_no").collect()]
        assert np.allclose(got, plain_targets(sizes))
    many = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, null, concat('s', id % 5)) source", "1 + id * id % 97 size")
    taken = mixing.mix(many, mixing.source_targets(many)).cache()
    assert taken.count() == 3000 and taken.agg(F.max("copies")).first()[0] <= 2
    off = taken.groupBy("source").agg((F.sum(F.col("copies") * F.col("size")) - F.first("target")).alias("off")).collect()
    assert all(abs(r["off"]) <= 97 for r in off)  # no more than one document
    kept = mixing.take_mix(spark, corpus, "")
    assert kept.columns == corpus.columns and not kept.isEmpty()
    assert mixing.take_mix(spark, nothing, "").isEmpty()


def test_fingerprints(corpus, nothing):
    outside = fingerprints.outside_lexicon(corpus)
    texts = corpus.dropDuplicates(["doc_id"])
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(texts, ["doc_id"], outside).collect()}
    assert len(got) == 11 and got[1] == got[2] and got[4] == got[5] == got[6]
    pairs = corpus.sparkSession.createDataFrame([(got[1], got[2]), (got[1], got[3]), (got[7], got[8])], "a string, b string")
    same, other, near = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and other == 0 and near > 0.7
    assert fingerprints.fingerprint(nothing, ["doc_id"], fingerprints.outside_lexicon(nothing)).isEmpty()


def test_fingerprints_of_large_groups(spark):
    """Two groups of near copies, each a third of the rows, stay apart and near their own edited texts."""
    random.seed(5)
    word = lambda: f"w{random.randint(0, 10**9)}"
    bases = [[word() for _ in range(size)] for size in (200, 200, 33)]
    rows = [(i, " ".join([*bases[i % 3], word()] if i % 3 < 2 else [word() for _ in range(100)])) for i in range(300)]
    edited = [" ".join(bases[0][:170] + [word() for _ in range(30)]), " ".join(bases[2]), " ".join(bases[2][:-2])]
    docs = spark.createDataFrame(rows + [(300 + i, x) for i, x in enumerate(edited)], "doc_id long, text string")
    outside = fingerprints.outside_lexicon(docs.where("doc_id < 300"))
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint(docs, ["doc_id"], outside).collect()}
    pairs = spark.createDataFrame([(got[a], got[b]) for a, b in ((0, 3), (0, 1), (0, 300), (0, 2), (301, 302))], "a string, b string")
    near, other_group, edit, alone, short = [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert near > 0.7 and other_group < 0.1 and edit > 0.2 and alone < 0.1 and short > 0.5


def test_lexicon_counts_copies_once(spark):
    texts = ["copied words"] * 50 + [f"common own{i}" for i in range(100)]
    docs = spark.createDataFrame([(x,) for x in texts], "text string")
    slot = lambda x: spark.range(1).select(F.pmod(F.xxhash64(F.lit(x)), F.lit(fingerprints.SLOTS))).first()[0]
    assert [r["slot"] for r in fingerprints.outside_lexicon(docs).collect()] == [slot("common")]


def test_shingle_sets():
    texts = [r[1] for r in ROWS] + ["a b c d A B C D", "x\vy", "b a"]
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    plain = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()) for w in words]
    found = [set(x.tolist()) for x in shingles.shingle_sets(texts, 4)]
    assert [len(x) for x in found] == [len(x) for x in plain]
    for (a, b), (x, y) in zip(itertools.combinations(found, 2), itertools.combinations(plain, 2), strict=True):
        assert len(a & b) == len(x & y)


def test_similar_documents(spark, corpus, nothing):
    random.seed(2)
    texts = []
    for size in [3, 6, 7, 8, 12, 40, 41, 150]:
        base = [f"w{random.randint(0, 9999)}" for _ in range(size + 3)]
        for _ in range(12):  # copies with a few changed words, near the limit
            texts.append(" ".join(w if random.random() > 0.02 else "new" + str(random.random()) for w in base))
    sets = [set(zip(*[t.split()[i:] for i in range(4)])) for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["component_id"] for r in similar.similar_groups(docs).orderBy("doc_id").collect()] == group
    got = by_id(similar.similar_groups(corpus))
    assert [got[i]["component_id"] for i in range(1, 12)] == [1, 1, 3, 4, 5, 6, 7, 7, 9, 10, 11]
    assert [got[i]["n_shingles"] for i in (4, 5, 6, 10)] == [0, 0, 0, 1]
    assert similar.similar_groups(nothing).isEmpty()


def test_near_copies_with_more_text_go(spark):
    words = [f"w{i}" for i in range(250)]
    docs = spark.createDataFrame([(1, " ".join(words[:200])), (2, " ".join(words[:240])), (3, " ".join(words[:150] + words[:0:-1]))], "doc_id long, text string")
    assert [r["component_id"] for r in similar.similar_groups(docs).orderBy("doc_id").collect()] == [1, 2, 3]
    assert sorted(r["doc_id"] for r in similar.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_sharding(spark):
    keys = spark.range(20_000)
    shard = lambda weights: sharding.assign_shard(F.col("id"), sharding.shard_tree(weights))
    both = keys.select(shard([1.0] * 16).alias("a"), shard([1.0] * 17).alias("b"), shard([3.0] + [1.0] * 15).alias("c")).cache()
    counts = [r["count"] for r in both.groupBy("a").count().collect()]
    assert len(counts) == 16 and max(counts) < 1.15 * 20_000 / 16 and min(counts) > 0.85 * 20_000 / 16
    assert both.where("a != b AND b != 16").isEmpty()
    assert both.where("a != c AND c >= 8").isEmpty()  # nothing moves into or within the other region


def test_exact_duplicates(corpus, nothing):
    got = exact_duplicates.find_copies(corpus).collect()
    assert len(got) == len(ROWS) and sum(r["kept"] for r in got) == 8
    found = {r["doc_id"]: r for r in got}
    assert found[1]["keep_id"] == 2 and found[4]["keep_id"] == found[5]["keep_id"] == 6
    assert found[1]["text_sha256"] == hashlib.sha256(ENGLISH.replace(" ", "").encode()).hexdigest()
    kept = exact_duplicates.keep_one_copy(corpus.sparkSession, corpus, "")
    assert kept.columns == corpus.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 3, 6, 7, 8, 9, 10, 11]
    assert exact_duplicates.find_copies(nothing).isEmpty()


def test_copies_with_null_and_shared_ids(spark):
    rows = [(None, "same"), (1, "same"), (None, "unique"), (5, "x"), (5, "y"), (6, "z"), (6, "z "), (7, "x"), (None, "n"), (None, "n")]
    kept = exact_duplicates.keep_one_copy(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, "same"), (None, "unique"), (5, "x"), (5, "y"), (6, "z "), (None, "n")], key=str)


def test_composed_fingerprints_and_clashes(spark):
    data = LONG.encode()
    base, at = exact_duplicates.BASES[0], exact_duplicates.CHUNK + 17
    value = 0
    for byte in data:
        value = (value * base + byte) % exact_duplicates.PRIME
    assert exact_duplicates.fingerprint(data) >> 31 == value
    one, two = (exact_duplicates.fingerprint(x) >> 31 for x in (data[:at], data[at:]))
    assert exact_duplicates.join_fingerprints(one, two, len(data) - at, base) == value
    # made-up fingerprints shared by different texts
    texts = [("ab", 5), ("a b", 5), ("cd", 6), ("ce", 6), (LONG, 7), (LONG, 7), (LONG, 8), (LONG[:-1] + "#", 8)]
    rows = [(2, value, exact_duplicates.chunk_digests(exact_duplicates.normalised(text))) for text, value in texts]
    shared = exact_duplicates.differing(spark.createDataFrame(rows, "bytes long, print long, chunks array<binary>"))
    assert sorted(map(tuple, shared.collect())) == [(2, 6), (2, 8)]


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, nothing):
    # made-up addresses and numbers
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda m, d: True, "ip": lambda m, d: all(int(x) <= 255 for x in m.split(".")),
             "card": lambda m, d: 13 <= len(d) <= 19 and luhn(d), "phone": lambda m, d: 9 <= len(d) <= 15}
    random.seed(3)
    texts = ["".join(random.choices(["1", "4", "42", "0", ".", "-", " ", "+", "@", "a", "b.c", "🙂", "(", ")", "4111 1111 1111 1111", "+1 (234) 567-8901",
                                     "x@y.zz", "10.0.0.255"], k=random.randint(0, 40))) for _ in range(600)] + [None, "1 " * 20_000, "a" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = by_id(personal_data.find_personal_data(docs).select("doc_id", personal_data.spans_text(F.col("certain")).alias("spans")))
    for i, text in enumerate(texts):
        found = [f"{k}:{m.start()}:{m.end()}" for k in plain for m in re.finditer(plain[k], text or "") if valid[k](m[0], re.sub("[^0-9]", "", m[0]))]
        assert got[i]["spans"] == ",".join(found), text
    assert personal_data.find_personal_data(nothing).isEmpty()


def test_votes_are_weighed():
    counts = {(1, 1, 0, 1): 90, (1, 0, 0, 0): 60, (0, -1, 0, -1): 80, (-1, 0, 0, 0): 70}
    chance = personal_data.chances(counts)
    assert chance[1, 1, 0, 1] > 0.9 and chance[0, -1, 0, -1] < 0.1


