"""Call-centre recording manifests, audits and analytics on PySpark."""
