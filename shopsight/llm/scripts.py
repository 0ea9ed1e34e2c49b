"""Patterns for scripts that are written without spaces between words."""

#: Thai, kana and ideographs, for use inside a character class.  Ranges of code points match
#: several times faster than named scripts, which are looked up for every character.
UNSPACED = r"\u0E00-\u0E7F\u3005-\u3007\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
