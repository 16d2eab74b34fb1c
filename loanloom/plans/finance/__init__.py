"""Financial reports for accountants, funders and auditors."""
