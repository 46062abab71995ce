"""The staff database: loading, bulk onboarding, pay reports and the reporting hierarchy."""
