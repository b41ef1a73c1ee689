"""Every corpus job against its plain version, on small tables with odd rows."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from adflow.llm import bpe, chat, decontaminate, lines, main_text, near_copies, pii, quality, spans, toxicity
from tests.llm import expected

SCHEMA = "doc_id bigint, text string, source string, n_words bigint, rest string"


def made_up_texts() -> list[tuple]:
    """Invented prose with copies, shared passages, repeats and personal data made up for the test."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randint(1, 6))) for _ in range(400)]

    def prose(size):
        return " ".join(rng.choice(vocabulary) for _ in range(size))

    base, passage, line = prose(200), prose(60), "A line that many documents share."
    near = base.split()
    near[100] = "changed"
    texts = [None, "", " \n\t", "one", "one two three four", "One two three four", base, base, " ".join(near)]
    texts += [f"{prose(80)} {passage}\n{prose(50)}" for _ in range(25)]
    texts += [f"{line}\n{prose(30)}\n  {line.upper()} \n{prose(5)}" for _ in range(4)]
    texts += ["la " * 3000, prose(20000), "x" * 50000, "7" * 20000]
    texts += ["mail a.b@c.example.org@d.example, 1.2.3.4.5 or 300.1.1.1; 4111 1111-1111 1111 and +1 (222) 555-0100."]
    texts += ["IBAN DE89 3704 0044 0532 0130 00, phone 555-123-4567, number 555-123-4567 \x85 é"]
    return list(enumerate(texts))


TEXTS = made_up_texts()
ITEMS = [(0, " ".join(TEXTS[12][1].split()[85:110])), (1, "Four, ONE"), (2, None), (3, ""), (10, TEXTS[6][1][:300])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, text, None, 1, "x") for i, text in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(6, 40)] + [(None, 1, 1), (7, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def by_id(df, *columns):
    return {row[0]: tuple(row)[1:] for row in (df.select("doc_id", *columns) if columns else df).collect()}


def test_quality_counts(spark, folder):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert by_id(quality.quality_report(spark, folder), *columns) == {i: expected.quality(t) for i, t in TEXTS}


def test_quality_wording(spark, folder):
    report = by_id(quality.quality_report(spark, folder), "base_failed", "kept", "log_ratio")
    ratios = expected.log_ratio(TEXTS, set(range(7, 40)) | {6})
    assert {i: round(row[2], 6) for i, row in report.items()} == {i: round(ratio, 6) for i, ratio in ratios.items()}
    assert all(kept == (not failed and ratio >= quality.MIN_LOG_RATIO) for failed, kept, ratio in report.values())


def test_personal_data(spark, folder):
    report = pii.personal_data_report(spark, folder)
    columns = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"]
    assert by_id(report, *columns) == {i: expected.personal_data(t) for i, t in TEXTS[:-3] + TEXTS[-2:]} | {
        TEXTS[-3][0]: (0, 0, 0, 0, expected.sha(""))
    }
    last = by_id(report, "spans")[TEXTS[-1][0]][0].split(",")
    text = TEXTS[-1][1]
    iban, phone, again = text.index("DE89"), text.index("555"), text.rindex("555")
    assert last == [f"iban:{iban}:{iban + 27}", f"local_phone:{phone}:{phone + 12}", f"local_phone:{again}:{again + 12}"]


def test_common_lines(spark, folder):
    assert by_id(lines.common_line_report(spark, folder)) == expected.common_lines(TEXTS)


@pytest.mark.parametrize("newest_first", [True, False])
def test_line_runs_count_exactly_in_any_order_of_batches(spark, newest_first):
    rng = random.Random(1)
    rows = [(doc, bytes([key])) for doc in range(400) for key in {int(rng.paretovariate(0.6)) % 200 for _ in range(6)}]
    keys = spark.createDataFrame(rows, "doc_id bigint, key binary")
    runs = lines.LineRuns(min_documents=3, runs_per_level=3)
    for start in sorted(range(0, 400, 80), reverse=newest_first):
        runs.add(keys.where(F.col("doc_id").between(start, start + 79)))
    holders = {key: [doc for doc, other in rows if other == key] for _, key in rows}
    wanted = {key: max(found) for key, found in holders.items() if len(found) >= 3}
    assert {bytes(row["key"]): row["last"] for row in runs.common().collect()} == wanted
    # Later batches leave out what the runs already settle.
    latest = {bytes(row["key"]) for row in runs.runs()[-1].rows.collect()}
    settled = {key for key, found in holders.items() if sum(doc >= 240 for doc in found) >= 9}
    assert settled and (not settled & latest if newest_first else settled & latest)


def test_repeated_passages(spark, folder):
    assert by_id(spans.repeated_passage_report(spark, folder)) == expected.repeated_passages(TEXTS)


def test_near_copies(spark, folder):
    assert by_id(near_copies.near_copy_report(spark, folder)) == expected.near_copies(TEXTS)


def test_near_copies_around_a_shared_passage(spark, monkeypatch):
    """Short invented texts quote one passage at varying length; others are edits of one text."""
    monkeypatch.setattr(near_copies, "CROWDED", 2)
    rng = random.Random(5)

    def prose(size):
        return [f"w{rng.randrange(5000)}" for _ in range(size)]

    passage, base = prose(60), prose(150)
    texts = [" ".join(prose(own) + passage + prose(own // 3)) for own in range(0, 60) for _ in range(2)]
    for edits in range(1, 8):
        for _ in range(12):
            copy = list(base)
            for at in rng.sample(range(150), edits):
                copy[at] = rng.choice(["other", "changed", *prose(3)])
            texts.append(" ".join(copy))
    rows = list(enumerate(texts))
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert by_id(found) == expected.near_copies(rows)


def test_benchmark_overlap(spark, folder):
    assert by_id(decontaminate.benchmark_overlap(spark, folder)) == expected.benchmark_overlap(TEXTS, ITEMS)


def test_tokens_round_trip_and_offsets(docs):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    decoded = bpe.decode(bpe.encode(docs, ranks), ranks)
    assert by_id(decoded, "text_bytes") == {i: ((text or "").encode(),) for i, text in TEXTS}
    vocabulary = bpe.ByteBpe(bpe.read_ranks(ranks))
    ids = vocabulary.encode(["a 日本😀"])[0]
    starts, ends = vocabulary.offsets(ids)
    assert starts[0] == 0 and ends[-1] == 5 and all(a < b for a, b in zip(starts, ends))


def test_tokens_equal_tiktoken():
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = ["".join(rng.choice(part) for _ in range(30)) for part in ("ab", "a ", "=-", " \n\t", "é日1", "'sl") for _ in range(50)]
    # The first and last code point of each late range, their neighbours, and letters and digits around them.
    edges = [int(code, 16) + step for code in bpe.LATE_CHARACTERS.replace("-", " ").split() for step in (-1, 0, 1)]
    texts += ["".join(f"a{chr(code)}b {chr(code)}1{chr(code)}=" for code in edges)]
    texts += ["".join(rng.choice([chr(rng.choice(edges)), *"a1 =é"]) for _ in range(60)) for _ in range(200)]
    got = [memoryview(ids).cast("I").tolist() for ids in bpe.ByteBpe(ranks).encode(texts)]
    assert got == [other.encode_ordinary(text) for text in texts]


def test_toxicity_learns_and_spots_misspellings():
    # Insults made up for the test; "grumblefist" is never seen in training.
    rng = random.Random(2)
    words = ["".join(rng.choice("aeiorstln") for _ in range(5)) for _ in range(200)]
    texts, labels = [], []
    for at in range(200):
        text = [rng.choice(words) for _ in range(rng.randint(5, 120))]
        if at % 2:
            text.insert(rng.randrange(len(text)), rng.choice(["grumblefish", "grumblefisk", "Grumblefish"]))
        texts.append(" ".join(text))
        labels.append(at % 2)
    import numpy as np
    import pyarrow as pa

    scores = toxicity.train(texts, np.array(labels)).scores(
        pa.array([" ".join(words[:100]) + " grumblefist " + " ".join(words[100:]), " ".join(words), "", None])
    )
    assert scores[0] >= 0.5 and (scores[1:] < 0.5).all()


def test_toxicity_report_runs_on_odd_rows(spark, folder):
    rows = toxicity.toxicity_report(spark, folder).collect()
    assert len(rows) == len(TEXTS) and all(0 <= row["score"] <= 1 for row in rows)


def test_conversations_keep_longest_snapshot(spark):
    # Chat turns made up for the test.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi")]
    turns += [(4, 0, "user", "hi"), (4, 1, "assistant", "hello"), (5, 0, None, None), (None, 0, "user", "lost")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = {row["conv_id"]: row for row in chat.render_conversations(table).collect()}
    assert sorted(rows) == [2, 5] and (rows[2]["n_turns"], rows[2]["n_copies"]) == (2, 2)
    assert rows[2]["text"] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"


def test_main_text():
    # A page made up for the test.
    page = """<html><head><title>T</title></head><body><div class="cookie-notice">We use cookies.</div>
    <nav><a href="/">Home</a></nav><article><h1>Big &amp; small</h1><p>First <b>bold</b>
    line.<p>Second.</article><div id="comments"><p>Nice article, thanks a lot for writing it!</p></div>
    <aside>More</aside><form>Search</form><script>var x = "<p>no</p>";</script><footer>&copy; us</footer>"""
    assert main_text.extract_text(page) == "Big & small First bold line. Second."
    assert main_text.extract_text("") == "" and main_text.extract_text("<p><b") == ""


def test_main_text_believes_names_only_beside_content():
    # Pages made up for the test.
    text = "Sentences with enough words to be the content of a page, one after another. " * 3
    body = f"<p>{text}</p><p>Short.</p><p>{text}</p>"
    wanted = " ".join([text.strip(), "Short.", text.strip()])
    for page in (
        f"<nav>Home</nav><article class='post comments-open'>{body}</article>",
        f"<div class='share-wrap'>{body}</div><footer>Imprint</footer>",
        f"<div class='share-wrap'><article>{body}</article></div>",
        f"<article>{body}</article><div id='comments'><p>{text * 9}</p></div>",
    ):
        assert main_text.extract_text(page) == wanted


def test_labels_are_a_minimum_cut():
    rng = random.Random(3)

    def cost(labels, evidence, ties):
        against = sum(max(-value if label else value, 0.0) for label, value in zip(labels, evidence))
        return against + sum(tie for tie, one, other in zip(ties, labels, labels[1:]) if one != other)

    for _ in range(200):
        size = rng.randint(1, 8)
        evidence = [rng.uniform(-2, 2) for _ in range(size)]
        ties = [rng.uniform(0, 1) for _ in range(size - 1)]
        best = min(cost(labels, evidence, ties) for labels in itertools.product([True, False], repeat=size))
        assert abs(cost(main_text.content_side(evidence, ties), evidence, ties) - best) < 1e-9
    assert main_text.content_side([2.0, -0.5, 2.0], [0.4, 0.4]) == [True, True, True]
    assert main_text.content_side([-2.0, 0.5, -2.0], [0.4, 0.4]) == [False, False, False]


def test_long_words_of_the_same_letters_stay_apart(spark):
    """Two orders of the same letters, made up so that the polynomial of their letters is the same."""
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    rng = random.Random(8)
    around = [[f"w{rng.randrange(9)}{at}" for at in range(40)] for _ in range(2)]
    rows = [(1, word), (2, other), (3, " ".join(around[0] + [word] + around[1])), (4, " ".join(around[0][:30] + [other] + around[1][:30]))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert by_id(near_copies.near_copy_groups(table)) == expected.near_copies(rows)
    removed = spans.drop_repeated_passages(table, window=2 + 20)
    assert "".join(row["text"] for row in removed.where("doc_id < 3").collect()) == word + other


def test_many_phone_numbers_cost_in_proportion():
    # Phone numbers made up for the test.
    text = " ".join(f"phone 555-{at % 900 + 100}-{at % 10000:04d}" for at in range(30000))
    assert len(pii.find_spans(text)) == 30000


def test_filters_keep_columns_and_accept_empty_tables(spark, docs):
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    model = toxicity.train([], [])
    filters = [
        lines.drop_common_lines,
        near_copies.drop_near_copies,
        spans.drop_repeated_passages,
        lambda table: decontaminate.drop_contaminated(table, benchmark),
        lambda table: toxicity.drop_toxic(table, model),
    ]
    for apply in filters:
        assert apply(docs).columns == docs.columns
        assert apply(docs.limit(0)).count() == 0
    assert near_copies.drop_near_copies(docs).where(F.col("doc_id").isin(7, 8)).isEmpty()
