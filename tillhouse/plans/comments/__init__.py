"""Comment pipelines: fact tables, banned-word moderation and a rating model."""
