"""Vocabularies and fixed values the catalog rules depend on.

Every operator takes these as parameters; the values here are the defaults.
"""

# File extensions of qualitative-data-analysis (QDA) project files.
QDA_EXTENSIONS = [
    "qdpx", "qdc", "mqda", "mqbac", "mqtc", "mqex", "mqmtr", "mx24", "mx24bac", "mc24",
    "mex24", "mx22", "mex22", "mx20", "mx18", "mx12", "mx11", "mx5", "mx4", "mx3",
    "mx2", "m2k", "loa", "sea", "mtr", "mod", "nvp", "nvpx", "atlasproj", "hpr7",
    "ppj", "pprj", "qlt", "f4p", "qpd",
]

# File extensions of primary research data.
PRIMARY_EXTENSIONS = [
    "pdf", "txt", "rtf", "docx", "doc", "odt", "mp3", "mp4", "wav", "m4a",
    "jpg", "jpeg", "png", "tiff", "xlsx", "xls", "csv",
]

# Lower-case substrings that mark a licence text as open (a plain substring
# test, not a legal check: "limited" contains "mit").
OPEN_LICENSE_MARKERS = [
    "cc0", "cc by", "cc-by", "creative commons", "public domain", "open data commons",
    "odc", "pddl", "odbl", "mit", "apache", "gpl",
]

# File statuses of the catalog.
SUCCEEDED = "SUCCEEDED"
FAILED_SERVER = "FAILED_SERVER_UNRESPONSIVE"
FAILED_LOGIN = "FAILED_LOGIN_REQUIRED"
FAILED_LARGE = "FAILED_TOO_LARGE"
RETRY = "RETRY"
QUEUED = "QUEUED"
FINAL_STATUSES = [SUCCEEDED, FAILED_LOGIN, FAILED_LARGE]

# Download limits: largest accepted payload in bytes and attempts per file.
MAX_FILE_BYTES = 524_288_000
MAX_ATTEMPTS = 3
SNIFF_BYTES = 500

# Search paging: the harvest reads at most this many pages per term.
MAX_SEARCH_PAGES = 50

# Source names as they appear in landed rows and the repositories dictionary.
JSON_SOURCE = "Dryad"
OAI_SOURCE = "FSD"

# OAI repository: host marker of landing pages, services base URL, and the
# query string recorded for harvested records.
OAI_HOST_MARKER = "fsd.example"
OAI_SERVICES_BASE = "https://services.fsd.example"
OAI_QUERY_STRING = "oai-pmh:data_kind:Qualitative"

# Open studies used when the open catalogue lists none.
FALLBACK_OPEN_STUDIES = ["FSD3892", "FSD3847"]

# Licence given to studies of the open access class.
OPEN_CLASS_LICENSE = "CC BY 4.0"
OPEN_CLASS_LICENSE_URL = "https://creativecommons.org/licenses/by/4.0/"

# Response kinds of landed metadata requests.
JSON_KINDS = ["search", "version", "versions", "files"]
RESPONSE_KINDS = JSON_KINDS + ["oai", "catalogue"]

# Link names tried, in order, for a listed file's download URL.
FILE_LINK_NAMES = ["stash:file-download", "stash:download", "self"]

DEFAULT_DOWNLOAD_METHOD = "API-CALL"
AUTHOR_ROLE = "AUTHOR"

CATALOG_TABLES = ["projects", "files", "keywords", "person_role", "licenses"]
