"""quarry: a Spark-native catalog builder for harvested research-data repositories.

Landed repository responses (JSON search pages and link documents, OAI-PMH XML,
HTML catalogue pages) and download logs are turned into a relational catalog of
projects, files, keywords, people and licences, with validation, statistics and
exports. Every job is a DataFrame transformation; nothing is collected to the
driver.
"""

__all__ = ["vocab", "tables", "session"]
