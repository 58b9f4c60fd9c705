"""Regular expressions shared by the tokenizers and line classifiers.

All patterns are Java regular expressions, passed to Spark as literals so that
SQL string escaping never touches them.
"""

# A word: letter runs joined by inner apostrophes or dots, digit runs joined by
# inner dots or commas, or runs of combining marks and underscores; adjacent
# pieces fuse into one word. Possessive quantifiers keep the JVM regex engine
# from recursing on very long runs (a 40,000-character line is one word).
WORD = r"(?:\p{L}++(?:['’.]\p{L}++)*+|\p{N}++(?:[.,]\p{N}++)*+|[\p{M}_]++)++"

# The same word pattern with plain quantifiers, for engines without possessives.
WORD_PLAIN = r"(?:\p{L}+(?:['’.]\p{L}+)*|\p{N}+(?:[.,]\p{N}+)*|[\p{M}_]+)+"

# A chapter heading line: "chapter", one space, then a digit or roman numeral
# letter, at the very start of the line, in any case.
HEADING = r"(?i)^chapter [0-9ivxlc]"

# The looser heading rule: "chapter" and a space at the start, in any case.
HEADING_LOOSE = r"(?i)^chapter "

# An indented heading, as found in contents lists.
HEADING_INDENTED = r"(?i)^\s+chapter "

# Case-sensitive delimiter used to cut a work's text into chapter pieces.
CHAPTER_SPLIT = r"Chapter|CHAPTER [0-9IVXLC]"

# The letters-and-apostrophes core of a word used by the author comparison.
CLEAN_WORD = r"[a-z']+"

# Sentence ends: a run of end punctuation with optional closing quotes or
# brackets (group 1), white space, then an optional opening quote or bracket
# and an upper-case letter (group 2). Text is cut between the two groups.
SENTENCE_BREAK = r"([.!?]+[\"'”’)]*)\s+([\"'“‘(]?\p{Lu})"

# SENTENCE_BREAK applied one line at a time (see operators.tokenize.sentences): a line that
# starts a sentence, a line that ends one, and a sentence piece inside one line (from a
# non-space character to the end punctuation of a break inside the line, or to the line end).
SENTENCE_START = r"^\s*[\"'“‘(]?\p{Lu}"
SENTENCE_END = r"[.!?][\"'”’)]*\s*$"
SENTENCE_PIECE = r"(?s)(?=\S).*?(?:[.!?]+[\"'”’)]*(?=\s+[\"'“‘(]?\p{Lu})|\z)"

# Text that is empty or only white space.
BLANK = r"^\s*$"
