from castmart.cli import main

raise SystemExit(main())
