"""leadlens: lead scoring and audience analytics for student-fair organisers, on Apache Spark.

The library turns raw account, fair-registration, CRM-message, chatbot-session and campaign
tables into one profile per registered person, scores and ranks the profiles, keeps the leads
that may be contacted, segments them and derives the reports, dashboard slices, product feeds
and exports a sales or marketing team works from. Every step is a lazy DataFrame transformation,
so Spark plans, partitions and shuffles the work.
"""

from leadlens.config import ScoringConfig

__all__ = ["ScoringConfig"]
