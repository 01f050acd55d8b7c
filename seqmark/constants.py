"""Fixed values shared by the operators."""

# The eleven annotation label codes an annotator may type for a box.
LABEL_CODES = ("t", "tn", "n", "st", "sn", "sst", "ssn", "ssst", "sssn", "ssssn", "sssst")

# Label codes that mark a section number rather than a title or body text.
SECTION_NUMBER_CODES = ("sn", "ssn", "sssn", "ssssn", "tn")

# Strings that replace a deleted box in every array slot of an export
# (current tool, then the older tool).
TOMBSTONES = ("DEL", "DELETED")

# Headings by level, from the contract's title down, and the codes of their numbers.
HEADING_CODES = ("t", "st", "sst", "ssst", "sssst")
HEADING_NUMBER_CODES = ("tn", "sn", "ssn", "sssn", "ssssn")

# Word pieces that open and close each model window.
SPECIAL_TOKENS = ("<s>", "</s>")

# Gold label id of a word piece that carries no label (continuation pieces, specials).
IGNORED_LABEL_ID = -100

# Padding piece used to fill a window to its full length.
PAD_TOKEN = "<pad>"

# Maximum number of word pieces in one model window.
WINDOW_LENGTH = 512

# Two boxes share a visual line when their vertical overlap ratio exceeds this.
LINE_IOU_THRESHOLD = 0.15

# Consecutive boxes overlapping more than this (2-D IoU) are flagged.
BOX_OVERLAP_THRESHOLD = 0.1

# XPath fragments of nodes that never carry visible text.
HIDDEN_XPATH_PARTS = ("/script", "/noscript")

# Name of the directory that holds edits files next to the main annotation files.
EDITS_DIR = "edits"

# Export kinds.
KIND_NODES = "nodes"
KIND_HIGHLIGHTS = "highlights"
KIND_EDITS = "edits"
