"""Regular expressions built from word lists, matched literally.

Java regular expressions (Spark) and RE2 (DuckDB) both try alternatives left to right and
prefer a greedy optional group, so the patterns below mean the same in both.
"""

from __future__ import annotations

from collections.abc import Iterable

# Chinese characters handled as single tokens and kept by text cleaning: U+4E00 to U+9FA5,
# written as literal characters because the two engines spell code-point escapes differently.
CJK_CLASS = "[一-龥]"

# A run of ASCII letters and digits is one token.
LATIN_RUN = "[A-Za-z0-9]+"


def literal(text: str) -> str:
    """Escape every ASCII sign so the text matches only itself."""
    out = []
    for ch in text:
        if ord(ch) < 128 and not ch.isalnum():
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def alternation(words: Iterable[str]) -> str:
    """Literal words joined in the given order: at each position the first listed word wins."""
    return "|".join(literal(w) for w in words if w)


def longest_word_pattern(words: Iterable[str]) -> str:
    """A pattern matching, at a position, the longest of the words that starts there.

    The words are laid out as a trie: each node lists its children and, when a word ends
    there, makes the rest optional. A greedy optional group tries the longer word first and
    falls back to the shorter one, so the cost per position grows with word length, not
    with the number of words.
    """
    root: dict = {}
    for w in set(words):
        if not w:
            continue
        node = root
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}
    return _node(root, top=True)


def _node(node: dict, top: bool = False) -> str:
    branches = [literal(ch) + _node(child) for ch, child in sorted(node.items()) if ch]
    if not branches:
        return ""
    body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
    if "" in node and not top:
        if len(branches) == 1 and len(branches[0]) > 1:
            body = "(?:" + body + ")"
        return body + "?"
    return body
