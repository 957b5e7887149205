"""Key columns. Courses are allocated independently, so every key starts with ``course_id``."""

COURSE_KEY = ["course_id"]
GROUP_KEY = ["course_id", "group_id"]
PERSON_KEY = ["course_id", "person_id"]

# Keys for the source, intermediate and destination groups of a move or chain.
SRC_KEY = ["course_id", "src"]
VIA_KEY = ["course_id", "via"]
DST_KEY = ["course_id", "dst"]
