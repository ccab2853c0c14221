import pytest

import brute
from _util import assert_same_rows, duck
from tunesift.functions.patterns import longest_word_pattern
from tunesift.operators.tokenize import Tokenizer, dictionary_words
from tunesift.plans import text


@pytest.mark.parametrize("which", ["small", "odd"])
def test_intent_and_flags_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    con = duck(base)
    assert_same_rows(text.classify_intent(spark, base), con.sql(text.CLASSIFY_INTENT_SQL).df())
    assert_same_rows(text.request_word_flags(spark, base), con.sql(text.REQUEST_WORD_FLAGS_SQL).df())
    assert_same_rows(text.choose_answers(spark, base), con.sql(text.CHOOSE_ANSWERS_SQL).df())
    assert_same_rows(text.dedupe_requests(spark, base), con.sql(text.DEDUPE_REQUESTS_SQL).df())
    assert_same_rows(text.load_dictionary(spark, base), con.sql(text.LOAD_DICTIONARY_SQL).df())
    assert_same_rows(text.discover_words(spark, base), con.sql(text.DISCOVER_WORDS_SQL).df())


def test_intent_examples(spark):
    from pyspark.sql import functions as F

    from tunesift.functions.text import classify_intent

    cases = {"来一首摇滚乐": "search", "想听周杰伦的歌": "search", "分手神曲疗愈心伤": "confide",
             "你好，推荐一首歌": "greeting", "this song": "greeting", "谢谢推荐": "thanks",
             "摇滚": "thanks", "": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r.text: r.i for r in df.select("text", classify_intent(F.col("text")).alias("i")).collect()}
    assert got == cases


def _tokens(spark, texts, words, force_join):
    wdf = spark.createDataFrame([(w,) for w in words], "word string")
    tok = Tokenizer(wdf, force_join=force_join)
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {r.id: list(r.tokens) for r in tok.tokenize(df, "id", "text").collect()}


@pytest.mark.parametrize("force_join", [False, True])
def test_tokenizer_examples(spark, force_join):
    words = ["推荐", "一首", "一首歌", "摇滚", "摇滚乐", "想听", "周杰伦", "分手", "神曲", "疗愈",
             "心伤", "流行", "民谣", "快乐", "主题词", "情绪词", "主题", "情绪", "词汇", "R&B"]
    texts = ["来一首摇滚乐", "想听周杰伦的歌", "分手神曲疗愈心伤", "推荐一首歌", None, "",
             "R&B remix 2024, 😀 情绪词：sad", "abcR&B"]
    got = _tokens(spark, texts, words, force_join)
    assert got[0] == ["来", "一首", "摇滚乐"]
    assert got[1] == ["想听", "周杰伦", "的", "歌"]
    assert got[2] == ["分手", "神曲", "疗愈", "心伤"]
    assert got[3] == ["推荐", "一首歌"]
    assert got[4] == [] and got[5] == []
    assert got[6] == ["R&B", "remix", "2024", "情绪词", "sad"]
    assert got[7] == ["abcR", "B"]


@pytest.mark.parametrize("force_join", [False, True])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_tokenizer_matches_brute_force(spark, request, which, force_join):
    base = request.getfixturevalue(which)
    words = brute.words(base)
    reqs = brute.read(base, "requests").drop_duplicates("request_id")
    songs = brute.read(base, "songs")
    texts = list(reqs["text"]) + list(songs["tags"])
    got = _tokens(spark, texts, sorted(words), force_join)
    for i, t in enumerate(texts):
        assert got[i] == brute.tokenize(t, words), t


def test_pattern_prefers_longest():
    import re

    p = re.compile(longest_word_pattern(["ab", "abcd", "a", "b+c"]))
    assert [m.group(0) for m in p.finditer("abcdabca b+c")] == ["abcd", "ab", "a", "b+c"]


def test_dictionary_words(spark):
    lines = spark.createDataFrame([("  摇滚乐 4381\t",), ("",), ("   ",), ("流行",), ("流行 3 n",),
                                   ("R&B\t12",)], "line string")
    got = sorted(r.word for r in dictionary_words(lines).collect())
    assert got == ["R&B", "摇滚乐", "流行"]


def test_long_texts_are_tokenized_across_pieces(spark):
    words = ["一首", "一首歌", "摇滚乐", "R&B"]
    long = "来一首摇滚乐R&B一首歌😀x9 " * 700
    got = _tokens(spark, [long, "一首歌" * 300], words, True)
    assert got[0] == brute.tokenize(long, set(words))
    assert got[1] == ["一首歌"] * 300
