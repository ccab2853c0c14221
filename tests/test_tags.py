import re
from collections import Counter

import pytest

import brute
from tunesift.plans import tags


def _pieces(text):
    return {p for p in re.split(r"[,，/|\s]", text or "") if p}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_suggestions_are_complete_and_better_than_the_genre(spark, request, which):
    base = request.getfixturevalue(which)
    cat = brute.catalog(base)
    cat = cat.assign(p=cat.tags.map(_pieces), genre=cat.genre.fillna("none"))
    held = cat[(cat.song_ord % 10 == 0) & cat.p.astype(bool)]
    learned = cat[(cat.song_ord % 10 != 0) & cat.p.astype(bool)]
    got = {r.song_mid: r for r in tags.complete_tags(spark, base).collect()}
    assert {m for m, r in got.items() if r.held_out} == set(held.song_mid)
    assert {m for m, r in got.items() if not r.held_out} == set(cat[~cat.p.astype(bool)].song_mid)
    known = set().union(*learned.p)
    assert all(len(set(r.suggested)) == min(3, len(known)) and set(r.suggested) <= known for r in got.values())
    right = plain = 0
    for song in held.itertuples():
        counts = Counter(t for p in learned[learned.genre == song.genre].p for t in p)
        plain += len({t for t, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3]} & song.p)
        right += len(set(got[song.song_mid].suggested) & song.p)
    assert right >= 0.8 * plain
