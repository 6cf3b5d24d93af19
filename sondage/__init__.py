"""sondage: survey analytics on Spark.

Clean wide form-submission exports, keep a submission table in sync through batch or streaming
upserts and deletes, profile respondent data, and assign respondents to population segments with
stratified CART decision trees. Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark's public DataFrame API.
"""

__version__ = "0.1.0"
