"""Models trained on postings and their reviews, for tasks where rule-based logic performs poorly."""
