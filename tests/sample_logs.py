"""Four short, hand-written synthetic logs for which the block rule and the legacy rule give different results."""

# Covers two searches, a duplicate line, a repeated open, IDs inside a query, and an open of a document not in the results.
QUICK_SEARCH_LOG = """\
SESSION_START 01.03.2020_09:00:00
QS 01.03.2020_09:00:10 {tax code 2020}
1001 REG011_1 REG011_2 LAW_7
DOC_OPEN 01.03.2020_09:01:00 1001 REG011_1
DOC_OPEN 01.03.2020_09:01:00 1001 REG011_1
DOC_OPEN 01.03.2020_09:02:00 1001 REG011_1
DOC_OPEN 01.03.2020_09:03:00 1001 LAW_7
QS Sun,_1_Mar_2020_09:04:00_+0300 {DOC_OPEN REG011_9}
-2002 REG011_3
DOC_OPEN 2020-03-01T09:05:00+03:00 -2002 REG011_3
DOC_OPEN 01.03.2020_09:06:00 -2002 REG011_9
SESSION_END 01.03.2020_09:07:00
"""
CARD_SEARCH_LOG = """\
SESSION_START 02.02.2020_10:00:00
CARD_SEARCH_START 02.02.2020_10:00:10
number ACC_100
CARD_SEARCH_END
3003 ACC_100 EXP411_5
DOC_OPEN 02.02.2020_10:01:00 3003 ACC_100
DOC_OPEN 02.02.2020_10:02:00 3003 EXP411_5
CARD_SEARCH_START 02.02.2020_10:03:00
number ACC_100
CARD_SEARCH_END
3004 EXP411_6
SESSION_END 02.02.2020_10:04:00
"""
CROSS_MIDNIGHT_LOG = """\
QS 02.02.2020_23:58:00 {lease} 4004 REG020_1 REG020_2
DOC_OPEN 02.02.2020_23:59:00 4004 REG020_1
DOC_OPEN 03.02.2020_00:01:00 4004 REG020_2
"""
# One deliberately malformed block per rejection reason.
MALFORMED_LOG = """\
stray line
QS 04.02.2020_08:00:00 {no results}
DOC_OPEN 5005 REG030_1
DOC_OPEN 99.99.2020_08:01:00 5005 REG030_2
"""

CLEAN_FILES = {
    "s1.log": QUICK_SEARCH_LOG,
    "s2.log": CARD_SEARCH_LOG,
    "s3.log": CROSS_MIDNIGHT_LOG,
}
ALL_FILES = {**CLEAN_FILES, "s4.log": MALFORMED_LOG}
