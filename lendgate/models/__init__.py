"""Machine learning models that replace a campaign's hard-coded constants and manual steps."""
