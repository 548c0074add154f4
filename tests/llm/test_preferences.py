from pyspark.sql import functions as F

from tollgate.llm.preferences import preference_pairs

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(chosen, rejected):
    def turns(rows, conv):
        return [(r, x) for _, r, x in sorted({(t, r or "", x or "") for c, t, r, x in rows if c == conv})]

    def render(turns):
        text, spans = "", []
        for role, said in turns:
            text += f"<|{role}|>\n"
            begin = len(text)
            text += f"{said}<|end|>\n"
            if role == "assistant":
                spans.append((begin, len(text)))
        return text, spans

    out = {}
    for conv in {c for c, *_ in chosen} & {c for c, *_ in rejected} - {None}:
        a, b = turns(chosen, conv), turns(rejected, conv)
        n = 0
        while n < min(len(a), len(b)) and a[n] == b[n]:
            n += 1
        (good, good_spans), (bad, bad_spans) = render(a[n:]), render(b[n:])
        if good_spans and bad_spans:
            out[conv] = (n, render(a[:n])[0], good, good_spans, bad, bad_spans)
    return out


def test_pairs_equal_brute_force(spark, sf001):
    # Made up: the rejected version breaks off the last answer of a real one, or starts differently.
    chosen = [tuple(r) for r in spark.read.parquet(f"{sf001}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    last = {}
    for c, t, r, _ in chosen:
        last[c] = max(last.get(c, 0), t if r == "assistant" else 0)
    rejected = [(c, t, r, x[: len(x) // 2] if t == last[c] or c % 7 == 0 else x) for c, t, r, x in chosen]
    expected = brute_force(chosen, rejected)
    rows = preference_pairs(spark.createDataFrame(chosen, TURNS), spark.createDataFrame(rejected, TURNS)).collect()
    assert len(expected) > 50
    assert {r[0]: (r[1], r[2], r[3], [tuple(s) for s in r[4]], r[5], [tuple(s) for s in r[6]]) for r in rows} == expected


def test_odd_turns(spark):
    # Made-up turns: nulls, repeated turns and numbers, equal versions, one version longer, no common start.
    chosen = [(1, 0, "user", None), (1, 0, "user", None), (1, 1, "assistant", "é𝒳"), (2, 0, None, "x"), (2, 1, "assistant", "same"), (3, 0, "user", "q"), (3, 1, "assistant", "a"),
              (4, 0, "assistant", "a"), (None, 0, "user", "x"), (5, 0, "user", "only here"), (6, None, "assistant", "a"), (6, 1, "assistant", "b")]
    rejected = [(1, 0, "user", ""), (1, 1, "assistant", ""), (2, 0, None, "x"), (2, 1, "assistant", "same"), (3, 0, "user", "q"),
                (4, 0, "assistant", "b"), (None, 0, "user", "y"), (6, None, "assistant", "a"), (6, 1, "assistant", "c")]
    frames = [spark.createDataFrame(rows, TURNS).withColumn("prompt", F.lit("made up")).withColumn("chosen", F.lit(1)) for rows in (chosen, rejected)]
    rows = {r["conv_id"]: r for r in preference_pairs(*frames).collect()}
    assert set(rows) == {1, 4, 6}
    assert rows[1]["prompt"] == "<|user|>\n<|end|>\n" and rows[4]["prompt"] == "" and rows[6]["prompt_turns"] == 1
    begin, end = rows[1]["chosen_spans"][0]
    assert rows[1]["chosen"][begin:end] == "é𝒳<|end|>\n"
    assert preference_pairs(frames[0].where(F.lit(False)), frames[1]).count() == 0
