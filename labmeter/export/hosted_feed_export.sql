-- The files of the hosted export hold exactly the rows that are due, while each tenant's fit into one.
-- uses: multi_tenant_export
SELECT *, 1::BIGINT AS chunk FROM multi_tenant_export
