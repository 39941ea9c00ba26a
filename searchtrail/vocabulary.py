"""Marker constants for the session logs."""

# Markers that the search service logs for events and session boundaries.
QUICK_SEARCH = "QS"
CARD_START = "CARD_SEARCH_START"
CARD_END = "CARD_SEARCH_END"
DOC_OPEN = "DOC_OPEN"
SESSION_START = "SESSION_START"
SESSION_END = "SESSION_END"

EVENT_WORDS = (QUICK_SEARCH, CARD_START, CARD_END, DOC_OPEN)
MARKERS = (*EVENT_WORDS, SESSION_START, SESSION_END)
SEARCH_EVENTS = (QUICK_SEARCH, CARD_START)
# Events that include a timestamp, a search ID and document IDs.
DOCUMENT_EVENTS = (*SEARCH_EVENTS, DOC_OPEN)
