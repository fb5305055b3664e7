"""All names, emails, phone numbers and malformed records in these tests are synthetic."""
